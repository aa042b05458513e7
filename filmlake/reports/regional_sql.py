"""DuckDB reference queries for testing the regional reports."""

from filmlake.functions.expressions_sql import (
    MONTH_CODES,
    entries,
    to_money,
    split_words,
)
from filmlake.plans.model_sql import WITH_MODEL

DATED_GROSSERS = f"""{WITH_MODEL}
SELECT title, release_month, round(release_day)::BIGINT AS release_day, release_year,
       {to_money("gross_crores")} AS gross_crores
FROM regional_titles WHERE release_month <> 'None' AND gross_crores IS NOT NULL
"""

RELEASES_BY_MONTH = f"""
SELECT month_no, count(*) AS n_releases FROM (
    SELECT DISTINCT title, release_year,
           coalesce(list_position({MONTH_CODES}, upper(release_month)), 0)::BIGINT AS month_no
    FROM regional_films
) GROUP BY ALL
"""

PERFORMER_HEIGHTS = f"""{WITH_MODEL}
SELECT job, count(*) AS n_performers, count(height_cm) AS n_measured, avg(height_cm) AS average_height_cm
FROM regional_performers GROUP BY ALL
"""

REGIONAL_PERFORMER_FILMS = f"""{WITH_MODEL}, listed AS (
    SELECT performer_name, job, {split_words("performer_name")} AS words, max(height_cm) AS height_cm
    FROM regional_performers WHERE performer_name IS NOT NULL GROUP BY performer_name, job
), casts AS (
    SELECT title, release_year, {entries("lower(cast_names)")} AS fragments FROM regional_films
), appearances AS (
    SELECT DISTINCT performer_name, title, release_year, true AS appears
    FROM listed JOIN casts ON len(words) > 0 AND list_has_all(fragments, words)
)
SELECT performer_name, job, height_cm, count(appears) AS n_films, min(release_year) AS first_year,
       max(release_year) AS last_year
FROM listed LEFT JOIN appearances USING (performer_name) GROUP BY ALL
"""
