"""DuckDB reference queries used to test the cast reports."""

from filmlake.plans.model_sql import WITH_MODEL

OLDEST_TITLE_CAST = f"""{WITH_MODEL}
SELECT DISTINCT start_year, tconst, nconst, primary_name
FROM titles JOIN title_principals USING (tconst) JOIN people USING (nconst)
WHERE start_year > 0 ORDER BY start_year, tconst, nconst LIMIT 10
"""

TITLE_CAST = f"""{WITH_MODEL}
SELECT DISTINCT primary_title, primary_name, known_for_titles, start_year, runtime_minutes
FROM titles LEFT JOIN title_principals USING (tconst) LEFT JOIN people USING (nconst)
WHERE primary_title = 'The Velmora Desk' AND start_year > 2005
ORDER BY runtime_minutes NULLS FIRST, primary_name NULLS FIRST, known_for_titles NULLS FIRST, start_year
LIMIT 10
"""

ACCLAIMED_ACTORS = f"""{WITH_MODEL}
SELECT nconst, primary_name, count(*) AS n_movies, count(*) FILTER (r.average_rating >= 8) AS n_acclaimed,
       avg(r.average_rating) AS average_rating,
       first(tconst ORDER BY r.average_rating DESC, num_votes DESC, tconst) AS best_tconst
FROM acting JOIN people USING (nconst) JOIN titles USING (tconst) JOIN ratings r USING (tconst)
WHERE title_type = 'movie' AND num_votes > 100 AND r.average_rating IS NOT NULL
GROUP BY nconst, primary_name
"""

ACTOR_CREATOR_PAIRS = f"""{WITH_MODEL}, creators AS (
    SELECT tconst, nconst AS creator, 'director' AS crew_role FROM directs
    UNION
    SELECT tconst, nconst, 'writer' FROM writes
)
SELECT nconst AS actor, creator, crew_role, count(*) AS n_titles, avg(average_rating) AS average_rating
FROM acting JOIN people USING (nconst) JOIN creators USING (tconst) LEFT JOIN ratings USING (tconst)
WHERE nconst <> creator GROUP BY nconst, creator, crew_role
"""
