"""DuckDB reference queries for testing the exact (non-approximate) rating reports."""

from filmlake.plans.model_sql import WITH_MODEL

BEST_MOVIES = f"""{WITH_MODEL}
SELECT tconst, primary_title, average_rating FROM titles JOIN ratings USING (tconst)
WHERE title_type = 'movie' AND num_votes > 100
ORDER BY average_rating DESC NULLS LAST, primary_title NULLS FIRST, tconst LIMIT 10
"""

WORST_SERIES = f"""{WITH_MODEL}
SELECT tconst, primary_title, average_rating FROM titles JOIN ratings USING (tconst)
WHERE title_type = 'tvSeries' AND num_votes > 100 AND average_rating IS NOT NULL
ORDER BY average_rating, primary_title NULLS FIRST, tconst LIMIT 10
"""

BEST_POPULAR_TITLES = """
SELECT DISTINCT primary_title, average_rating, num_votes FROM title_ratings LEFT JOIN title_basics USING (tconst)
WHERE num_votes > 1000000
ORDER BY average_rating DESC NULLS LAST, primary_title NULLS FIRST, num_votes LIMIT 10
"""

RUNTIME_BY_RATING = f"""{WITH_MODEL}, buckets AS (
    SELECT ceil(average_rating)::BIGINT AS rating, sum(runtime_minutes) AS total, count(*) AS n_titles
    FROM titles JOIN ratings USING (tconst)
    WHERE runtime_minutes IS NOT NULL AND average_rating IS NOT NULL
    GROUP BY ALL
)
SELECT rating, (sign(total) * ((abs(total) * 200 + n_titles) // (2 * n_titles)))::DOUBLE / 100 AS average_runtime,
       n_titles
FROM buckets ORDER BY rating DESC
"""
