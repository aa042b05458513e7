"""DuckDB reference query for testing the comparison of literal and repaired unpacking."""

from filmlake.functions.expressions_sql import trim_whitespace
from filmlake.plans.model_sql import WITH_MODEL


def _unnest_list(text: str) -> str:
    return f"unnest(string_split({trim_whitespace(text)}, ','))"


_LITERAL_TABLES = {
    "directs": "SELECT directors, tconst FROM crew SEMI JOIN people ON nconst = directors",
    "writes": "SELECT writers, tconst FROM crew SEMI JOIN people ON nconst = writers",
    "known_for": f"SELECT nconst, {_unnest_list('known_for_titles')} FROM people",
    "professions": f"SELECT nconst, {_unnest_list('primary_profession')} FROM people",
    "roles": rf"""
        SELECT tconst, nconst, job,
               if(characters = '\N', characters, string_split({trim_whitespace("characters")}[2:-2], ',')[1][2:-2])
        FROM roles_packed
    """,
    "regional_directors": f"""
        SELECT title, {_unnest_list("director")} FROM (SELECT DISTINCT title, director FROM regional_films)
    """,
    "regional_cast": f"SELECT title, {_unnest_list('cast_names')} FROM regional_films WHERE cast_names <> 'unknown'",
}

UNPACKING_REPAIRS = WITH_MODEL + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM ({literal_query} INTERSECT ALL FROM {table})) AS n_unchanged,
           (SELECT count(*) FROM ({literal_query} EXCEPT ALL FROM {table})) AS n_removed,
           (SELECT count(*) FROM (FROM {table} EXCEPT ALL {literal_query})) AS n_added
    """ for table, literal_query in _LITERAL_TABLES.items())
