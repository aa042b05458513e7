"""DuckDB reference queries for testing the key audits."""

from filmlake.functions.expressions_sql import entries
from filmlake.plans.model_sql import WITH_MODEL

AUDIT_PRIMARY_KEYS = WITH_MODEL + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_distinct,
           count(*) - count({key}) AS n_null, n_distinct = n_rows AS key_ok
    FROM {table}
    """
    for table, key in [
        ("people", "nconst"),
        ("titles", "tconst"),
        ("crew", "tconst"),
        ("ratings", "tconst"),
        ("roles", "tconst"),
        ("regional_titles", "title"),
        ("regional_performers", "performer_name"),
    ]
)

AUDIT_COMPOSITE_KEYS = WITH_MODEL + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {owner_col} AS owner_key, {entry_col} AS entry, count(*) AS n_rows
    FROM {table} WHERE {owner_col} IS NOT NULL GROUP BY {owner_col}, {entry_col} HAVING n_rows > 1
    """
    for table, owner_col, entry_col in [
        ("directs", "tconst", "nconst"),
        ("writes", "tconst", "nconst"),
        ("known_for", "nconst", "tconst"),
        ("professions", "nconst", "profession"),
        ("regional_directors", "title", "director"),
        ("regional_cast", "title", "cast_name"),
    ]
)

FIND_ORPHANS = " UNION ALL ".join(
    rf"""
    SELECT '{link}' AS link_name, missing_key, count(*) AS n_rows
    FROM (SELECT unnest(list_distinct({keys})) AS missing_key FROM (SELECT DISTINCT * FROM {child}))
    WHERE missing_key <> '\N' AND missing_key NOT IN (SELECT {parent})
    GROUP BY missing_key
    """
    for link, child, keys, parent in [
        ("crew_title", "title_crew", "[tconst]", "tconst FROM title_basics"),
        ("rating_title", "title_ratings", "[tconst]", "tconst FROM title_basics"),
        ("credit_title", "title_principals", "[tconst]", "tconst FROM title_basics"),
        (
            "known_for_title",
            "name_basics",
            entries("known_for_titles"),
            "tconst FROM title_basics",
        ),
        ("credit_person", "title_principals", "[nconst]", "nconst FROM name_basics"),
        (
            "director_person",
            "title_crew",
            entries("directors"),
            "nconst FROM name_basics",
        ),
        ("writer_person", "title_crew", entries("writers"), "nconst FROM name_basics"),
    ]
)

CREDIT_COVERAGE = """
SELECT tconst, t.tconst IS NOT NULL AS in_titles, c.tconst IS NOT NULL AS in_crew, r.tconst IS NOT NULL AS in_ratings,
       coalesce(p.n_credits, 0) AS n_credits, coalesce(p.n_people, 0) AS n_people
FROM (SELECT DISTINCT tconst FROM title_basics) t
FULL JOIN (SELECT DISTINCT tconst FROM title_crew) c USING (tconst)
FULL JOIN (SELECT DISTINCT tconst FROM title_ratings) r USING (tconst)
FULL JOIN (
    SELECT tconst, count(DISTINCT ordering) AS n_credits, count(DISTINCT nconst) AS n_people
    FROM title_principals GROUP BY ALL
) p USING (tconst)
"""

CHECK_DEPENDENCIES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{determinant}' AS determinant, '{dependent}' AS dependent,
           count(*) AS n_groups, count(*) FILTER (n_values > 1) AS n_violating, n_violating = 0 AS holds
    FROM (
        SELECT count(*) AS n_values FROM (SELECT DISTINCT {determinant}, {dependent} FROM {table})
        GROUP BY {determinant}
    )
    """
    for table, determinant, dependent in [
        ("title_crew", "tconst", "directors"),
        ("title_crew", "directors", "tconst"),
        ("title_crew", "tconst", "writers"),
        ("title_crew", "writers", "tconst"),
        ("title_principals", "nconst", "characters"),
        ("title_basics", "tconst", "primary_title"),
        ("title_basics", "primary_title", "tconst"),
        ("name_basics", "primary_name", "nconst"),
        ("regional_films", "title", "release_year"),
    ]
)
