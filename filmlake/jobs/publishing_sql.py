"""DuckDB reference queries for testing the publishing jobs."""

from filmlake.functions.expressions_sql import entries
from filmlake.plans.model_sql import WITH_MODEL
from filmlake.reports.comparison_sql import (
    COMPARE_GENRES,
    GROSS_VS_RATING,
    SHARED_FILMS_BY_YEAR,
)
from filmlake.reports.crew_sql import PROLIFIC_DIRECTORS
from filmlake.reports.genres_sql import GENRE_RATINGS
from filmlake.reports.ratings_sql import RUNTIME_BY_RATING

PUBLISH_MAIN_REPORTS = f"""
SELECT 'v_rated_genres' AS view_name, row_number() OVER (ORDER BY round(average_rating, 9) DESC, genre) AS place,
       genre AS label, average_rating AS measure
FROM ({GENRE_RATINGS}) QUALIFY place <= 20
UNION ALL
SELECT 'v_most_directings', row_number() OVER (ORDER BY n_credits DESC, nconst), primary_name, n_credits
FROM ({PROLIFIC_DIRECTORS})
UNION ALL
SELECT 'v_runtime_by_rating', row_number() OVER (ORDER BY rating DESC), rating::VARCHAR, average_runtime
FROM ({RUNTIME_BY_RATING})
"""

PUBLISH_CROSS_REPORTS = f"""
SELECT 'v_shared_films_by_year' AS view_name, count(*) AS n_rows, coalesce(sum(n_films), 0)::BIGINT AS n_titles
FROM ({SHARED_FILMS_BY_YEAR})
UNION ALL SELECT 'v_shared_film_genres', count(*), count(DISTINCT title) FROM ({COMPARE_GENRES})
UNION ALL SELECT 'v_gross_vs_rating', count(*), count(DISTINCT title) FROM ({GROSS_VS_RATING})
"""

TITLE_PROFILES = f"""{WITH_MODEL}, mentions AS (
    SELECT tconst, 'director' AS part, nconst, list_position({entries("directors")}, nconst) AS place
    FROM directs JOIN crew USING (tconst)
    UNION
    SELECT tconst, 'writer', nconst, list_position({entries("writers")}, nconst) FROM writes JOIN crew USING (tconst)
    UNION
    SELECT tconst, 'cast', nconst, ordering FROM acting
), billing AS (
    SELECT tconst,
           list(primary_name ORDER BY place) FILTER (part = 'director') AS directors,
           list(primary_name ORDER BY place) FILTER (part = 'writer') AS writers,
           list(primary_name ORDER BY place) FILTER (part = 'cast') AS cast_names
    FROM mentions JOIN people USING (nconst) WHERE primary_name IS NOT NULL GROUP BY tconst
)
SELECT tconst, primary_title, start_year, average_rating, num_votes, coalesce(directors, []) AS directors,
       coalesce(writers, []) AS writers, coalesce(cast_names, []) AS cast_names
FROM titles LEFT JOIN ratings USING (tconst) LEFT JOIN billing USING (tconst)
"""
