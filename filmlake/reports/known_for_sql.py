"""DuckDB reference queries for testing the known-for reports."""

from filmlake.plans.model_sql import WITH_MODEL

_NAMESAKES = rf"""{WITH_MODEL}, shared_names AS (
    SELECT primary_name, list(nconst ORDER BY nconst) AS nconsts FROM people
    WHERE primary_name <> '\N' GROUP BY ALL HAVING count(*) > 1
), name_titles AS (
    SELECT DISTINCT primary_name, tconst
    FROM shared_names JOIN people USING (primary_name) JOIN known_for USING (nconst)
)"""

KNOWN_FOR_SUMMARY = f"""{WITH_MODEL}, known_titles AS (
    FROM (SELECT DISTINCT * FROM known_for) JOIN titles USING (tconst) LEFT JOIN ratings USING (tconst)
)
SELECT nconst, primary_name, count(tconst) AS n_titles, max(runtime_minutes) AS longest_minutes,
       avg(average_rating) AS average_rating
FROM people LEFT JOIN known_titles USING (nconst) GROUP BY nconst, primary_name
"""

FILMOGRAPHIES = f"""{WITH_MODEL}
SELECT nconst, primary_name, tconst, primary_title, start_year
FROM people JOIN known_for USING (nconst) JOIN titles USING (tconst)
ORDER BY nconst, start_year NULLS FIRST, tconst
"""

SMALL_CAST_HITS = f"""{WITH_MODEL}, small_casts AS (
    SELECT tconst FROM known_for GROUP BY ALL HAVING count(*) < 30
)
SELECT DISTINCT primary_title, average_rating, num_votes, nconst, primary_name
FROM small_casts JOIN titles USING (tconst) JOIN ratings USING (tconst)
JOIN known_for USING (tconst) JOIN people USING (nconst)
WHERE num_votes > 100000
ORDER BY average_rating DESC NULLS LAST, primary_title NULLS FIRST, num_votes, nconst LIMIT 50
"""

NAMESAKE_TITLES = f"""{_NAMESAKES}
SELECT primary_name, tconst, primary_title, genre, start_year FROM name_titles JOIN titles USING (tconst)
"""

NAMESAKE_RATINGS = f"""{_NAMESAKES}
SELECT primary_name, nconsts, count(r.average_rating) AS n_titles, avg(r.average_rating) AS average_rating
FROM shared_names LEFT JOIN name_titles USING (primary_name) LEFT JOIN ratings r USING (tconst)
GROUP BY primary_name, nconsts
"""
