"""DuckDB reference queries that compute exact results for testing the genre reports."""

from filmlake.functions.expressions_sql import entries
from filmlake.plans.model_sql import WITH_MODEL

_TITLE_GENRES = f"""{WITH_MODEL}, title_genres AS (
    SELECT tconst, start_year, unnest(list_distinct({entries("genres")})) AS genre FROM titles
), genre_decades AS (
    SELECT tconst, genre,
           unnest(['all', CASE WHEN start_year > 0 THEN (start_year // 10 * 10)::VARCHAR ELSE 'unknown' END]) AS decade
    FROM title_genres
)"""

GENRE_RATINGS = f"""{WITH_MODEL}
SELECT genre, avg(average_rating) AS average_rating
FROM titles JOIN ratings r USING (tconst)
WHERE genre <> '' AND r.average_rating IS NOT NULL
GROUP BY genre ORDER BY 2 DESC, genre
"""

GENRE_DECADE_RATINGS = f"""{_TITLE_GENRES}
SELECT genre, decade, count(*) AS n_titles, coalesce(sum(num_votes), 0)::BIGINT AS n_votes,
       avg(r.average_rating) AS average_rating,
       sum(r.average_rating * num_votes) / nullif(sum(num_votes), 0) AS weighted_rating
FROM genre_decades JOIN ratings r USING (tconst)
WHERE r.average_rating IS NOT NULL
GROUP BY genre, decade
"""

EXACT_PEOPLE_BY_GENRE = f"""{_TITLE_GENRES}
SELECT genre, decade, count(DISTINCT tconst) AS n_titles, count(DISTINCT nconst) AS n_people
FROM genre_decades JOIN title_principals USING (tconst)
GROUP BY genre, decade
"""

BEST_MOVIES_PER_GENRE = f"""{_TITLE_GENRES}
SELECT g.genre,
       row_number() OVER (PARTITION BY g.genre ORDER BY average_rating DESC, num_votes DESC, tconst) AS place,
       tconst, primary_title, average_rating, num_votes
FROM title_genres g JOIN titles USING (tconst) JOIN ratings USING (tconst)
WHERE title_type = 'movie' AND num_votes > 100 AND average_rating IS NOT NULL
QUALIFY place <= 10
"""
