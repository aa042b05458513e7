"""DuckDB reference query for testing the change counts of a main catalogue update."""

from filmlake.jobs.ingest_sql import parsed_lines
from filmlake.plans.model_sql import WITH_MODEL
from filmlake.sources.datasets import MAIN_DATASETS

_MERGE_KEYS = {"name_basics": "nconst", "title_principals": "tconst, ordering"}
_MERGE_CTE_TEMPLATE = """{0} AS (
    WITH delivered AS (
        SELECT d.* EXCLUDE (line_id, status) FROM ({1}) d JOIN csv_lines USING (line_id)
        WHERE NOT list_contains(list_transform([{3}], lambda id: id IS NULL), true)
        QUALIFY row_number() OVER (PARTITION BY {2} ORDER BY file_name DESC, line_no DESC) = 1
    )
    FROM delivered UNION ALL FROM main.{0} ANTI JOIN delivered USING ({2})
)"""
_WITH_MERGED = "WITH " + ", ".join(
    _MERGE_CTE_TEMPLATE.format(
        dataset.name,
        parsed_lines(dataset),
        merge_keys,
        merge_keys.replace("ordering", "ordering::VARCHAR"),
    )
    for dataset in MAIN_DATASETS
    for merge_keys in [_MERGE_KEYS.get(dataset.name, "tconst")]
)
_CHANGE_COUNTS_TEMPLATE = """(
    WITH earlier AS ({1}), later AS ({2} FROM ({1}))
    SELECT '{0}' AS table_name, (SELECT count(*) FROM earlier) AS n_before, (SELECT count(*) FROM later) AS n_after,
           (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS n_added,
           (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS n_removed
)"""
_COMPARED_COLUMNS = {
    "people": "nconst, primary_name, birth_year, death_year"
} | dict.fromkeys(
    [
        "titles",
        "ratings",
        "directs",
        "writes",
        "known_for",
        "professions",
        "roles",
        "title_characters",
    ],
    "*",
)

UPDATE_MAIN_CATALOGUE = " UNION ALL ".join(
    _CHANGE_COUNTS_TEMPLATE.format(
        table, f"{WITH_MODEL} SELECT {columns} FROM {table}", _WITH_MERGED
    )
    for table, columns in _COMPARED_COLUMNS.items()
)
