"""DuckDB reference queries for testing the reports on staged tables."""

PERFECT_RATINGS = """
FROM title_ratings WHERE average_rating > 9.9 ORDER BY num_votes DESC NULLS LAST, tconst LIMIT 10
"""

MOST_CREDITED = """
SELECT nconst, count(*) AS n_credits FROM title_principals GROUP BY ALL ORDER BY n_credits DESC, nconst LIMIT 10
"""

EARLIEST_PEOPLE = """
FROM name_basics ORDER BY birth_year NULLS FIRST, nconst LIMIT 10
"""

OLDEST_ADULT_TITLES = """
FROM title_basics WHERE is_adult = 1 AND start_year > 0 ORDER BY start_year, tconst LIMIT 10
"""

TOP_DIRECTOR_LISTS = """
SELECT directors, count(*) AS n_rows FROM title_crew GROUP BY ALL
ORDER BY n_rows DESC, directors NULLS FIRST LIMIT 10
"""
