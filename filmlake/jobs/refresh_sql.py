"""DuckDB reference queries for testing the audit summaries returned by the refresh jobs."""

from filmlake.plans.model_sql import WITH_MODEL

_SUMMARY_TEMPLATE = """
SELECT '{0}' AS table_name, n_rows, n_keys, n_rows = n_keys AS key_ok, n_orphans FROM (
    SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT {1} FROM {0})) AS n_keys,
           count(*) FILTER ({2}) AS n_orphans
    FROM {0}
)
"""
_ORPHAN_TITLE_PREDICATE = "tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM titles WHERE tconst IS NOT NULL)"
_ORPHAN_FILM_PREDICATE = "title IS NOT NULL AND title NOT IN (SELECT title FROM regional_titles WHERE title IS NOT NULL)"

REFRESH_MAIN_CATALOGUE = WITH_MODEL + " UNION ALL ".join(
    _SUMMARY_TEMPLATE.format(*table)
    for table in [
        ("people", "nconst", "false"),
        ("titles", "tconst", "false"),
        ("ratings", "tconst", _ORPHAN_TITLE_PREDICATE),
        ("directs", "nconst, tconst", _ORPHAN_TITLE_PREDICATE),
        ("writes", "nconst, tconst", _ORPHAN_TITLE_PREDICATE),
        ("known_for", "nconst, tconst", _ORPHAN_TITLE_PREDICATE),
        ("professions", "nconst, profession", "false"),
        ("roles", "tconst, nconst, character_name", _ORPHAN_TITLE_PREDICATE),
        ("title_characters", "tconst, nconst, character_name", _ORPHAN_TITLE_PREDICATE),
    ]
)

REFRESH_REGIONAL_CATALOGUE = WITH_MODEL + " UNION ALL ".join(
    _SUMMARY_TEMPLATE.format(*table)
    for table in [
        ("regional_performers", "performer_name", "false"),
        ("regional_titles", "title", "false"),
        ("regional_directors", "title, director", _ORPHAN_FILM_PREDICATE),
        ("regional_genres", "title", _ORPHAN_FILM_PREDICATE),
        ("regional_cast", "title, cast_name", _ORPHAN_FILM_PREDICATE),
    ]
)
