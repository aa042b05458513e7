"""DuckDB reference queries for testing the director and writer reports."""

from filmlake.plans.model_sql import WITH_MODEL

PROLIFIC_DIRECTORS = f"""{WITH_MODEL}
SELECT nconst, primary_name, count(*) AS n_credits FROM directs JOIN people USING (nconst)
GROUP BY ALL HAVING n_credits > 2000 ORDER BY n_credits DESC, nconst LIMIT 30
"""

PROLIFIC_CREATORS = f"""{WITH_MODEL}
SELECT nconst, primary_name, count(*) AS n_credits
FROM (FROM directs UNION ALL FROM writes) JOIN people USING (nconst)
GROUP BY ALL HAVING n_credits > 3000 ORDER BY n_credits DESC, nconst
"""

DIRECTORS_BORN_IN = f"""{WITH_MODEL}
SELECT nconst, primary_name, primary_profession FROM people SEMI JOIN directs USING (nconst)
WHERE birth_year = 1998
"""

WHOLE_LIST_FILTER_LOSS = f"""{WITH_MODEL}, credits AS (
    SELECT 'director' AS crew_role, nconst, tconst, directors = nconst AS alone FROM directs JOIN crew USING (tconst)
    UNION
    SELECT 'writer', nconst, tconst, writers = nconst FROM writes JOIN crew USING (tconst)
)
SELECT crew_role, nconst, count(*) AS n_titles, count(*) FILTER (alone) AS n_whole,
       count(*) FILTER (NOT alone) AS n_lost
FROM credits GROUP BY ALL
"""
