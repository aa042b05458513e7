"""DuckDB reference queries for testing the modeling jobs."""

from filmlake.functions.expressions_sql import to_money
from filmlake.plans.model_sql import WITH_MODEL

MODEL_PEOPLE = f"{WITH_MODEL} FROM people"
MODEL_TITLES = f"{WITH_MODEL} FROM titles"
MODEL_CREW_LISTS = f"{WITH_MODEL} FROM crew"
MODEL_RATINGS = f"{WITH_MODEL} FROM ratings"
MODEL_ROLES = f"{WITH_MODEL} FROM roles_packed"
MODEL_TITLE_CHARACTERS = f"{WITH_MODEL} FROM title_characters"
MODEL_REGIONAL_PERFORMERS = f"{WITH_MODEL} FROM regional_performers"

MODEL_REGIONAL_TITLES = f"""{WITH_MODEL}
SELECT title, release_month, round(release_day)::BIGINT AS release_day, release_year,
       {to_money("gross_crores")} AS gross_crores
FROM regional_titles
"""

MODEL_REGIONAL_DIRECTOR_LISTS = "SELECT DISTINCT title, director FROM regional_films"
MODEL_REGIONAL_GENRE_LISTS = (
    "SELECT DISTINCT title, genre FROM regional_films WHERE genre <> 'None'"
)
MODEL_REGIONAL_CAST_LISTS = (
    "SELECT title, cast_names FROM regional_films WHERE cast_names <> 'unknown'"
)
