"""DuckDB reference queries for testing the exact profiles."""

from filmlake.sources.datasets import MAIN_DATASETS, STAGED_DATASETS

STAGING_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{dataset.name}' AS table_name, count(*) AS n_rows FROM {dataset.name}"
    for dataset in STAGED_DATASETS
)

PROFILE_MISSING_VALUES = " UNION ALL ".join(rf"""
    SELECT '{dataset.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null,
           count(*) FILTER ({column}::VARCHAR = '\N') AS n_marker,
           count(*) FILTER ({column}::VARCHAR = '') AS n_empty,
           count(*) FILTER ({column}::VARCHAR IN ('None', 'unknown', 'MM')) AS n_placeholder,
           count(*) FILTER ({"NULL" if data_type == "string" else column} = 0) AS n_zero
    FROM {dataset.name}
    """ for dataset in STAGED_DATASETS for column, data_type in dataset.columns.items())

DISCOVER_STAGING_KEYS = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(DISTINCT {column}) AS n_distinct, n_distinct = n_rows AS is_key
    FROM {dataset.name}
    """ for dataset in MAIN_DATASETS for column in dataset.columns)
