"""DuckDB reference queries for testing the normalization jobs."""

from filmlake.functions.expressions_sql import MONTH_CODES, to_money
from filmlake.plans.model_sql import WITH_MODEL

SPLIT_DIRECTORS = f"{WITH_MODEL} SELECT nconst AS director, tconst FROM directs"
SPLIT_WRITERS = f"{WITH_MODEL} SELECT nconst AS writer, tconst FROM writes"
SPLIT_KNOWN_FOR = f"{WITH_MODEL} FROM known_for"
SPLIT_PROFESSIONS = f"{WITH_MODEL} FROM professions"
FIRST_CHARACTER = f"{WITH_MODEL} FROM roles"
SPLIT_REGIONAL_CAST = f"{WITH_MODEL} FROM regional_cast"
SPLIT_REGIONAL_DIRECTORS = f"{WITH_MODEL} FROM regional_directors"
FIRST_REGIONAL_GENRE = f"{WITH_MODEL} FROM regional_genres"

BUILD_RELEASE_DATES = f"""{WITH_MODEL}, parts AS (
    SELECT *, coalesce(round(release_day), 1) AS day_no,
           CASE WHEN coalesce(upper(release_month), 'MM') = 'MM' THEN 1
                ELSE list_position({MONTH_CODES}, upper(release_month)) END AS month_no
    FROM regional_titles
), judged AS (
    SELECT *, CASE WHEN release_year IS NULL OR release_year NOT BETWEEN 1 AND 9999 THEN 'bad_year'
                   WHEN month_no IS NULL THEN 'bad_month'
                   WHEN TRY(make_date(release_year, month_no, day_no::BIGINT)) IS NULL THEN 'bad_day'
              END AS problem
    FROM parts
)
SELECT title, release_year,
       CASE WHEN problem IS NULL THEN make_date(release_year, month_no, day_no::BIGINT) END AS release_date,
       {to_money("coalesce(gross_crores, 0)")} AS gross_crores, problem
FROM judged
"""
