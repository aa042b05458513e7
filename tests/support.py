"""Test helpers for comparing Spark results with DuckDB and building small input datasets."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from filmlake.sources.datasets import RATING_FEED, STAGED_DATASETS, Dataset
from filmlake.sources.delivery import LINE_COLUMNS
from filmlake.storage.files import Folder

INPUT_DATASETS = (
    *STAGED_DATASETS,
    RATING_FEED,
    Dataset("csv_lines", LINE_COLUMNS),
    Dataset("tsv_lines", LINE_COLUMNS),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "varchar[]": "array<string>"}


def write_rows(path: Path, dataset: Dataset, rows) -> None:
    """Write tuples or dicts to a single Parquet file. Dicts may omit columns."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in dataset.columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(dataset.columns, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(folder: Path, **rows_by_table) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    assert set(rows_by_table) <= {dataset.name for dataset in INPUT_DATASETS}
    for dataset in INPUT_DATASETS:
        write_rows(
            folder / f"{dataset.name}.parquet",
            dataset,
            rows_by_table.get(dataset.name, []),
        )
    return str(folder)


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in a folder and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for dataset in INPUT_DATASETS:
            path = Path(dataset.parquet_path(folder))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {dataset.name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes, strict=True)
        ]
        return columns, result.fetchall()


def evaluate(
    spark: SparkSession, column_fn, values, schema: str = "value string"
) -> list:
    """Apply a column function to each value or tuple of values and collect the results."""
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], schema
    )
    return [
        row[0]
        for row in df.select(column_fn(*(df[name] for name in df.columns))).collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def write_files(
    folder: Path, files: dict[tuple[str, str], list[str]], line_ending: str = "\n"
) -> str:
    """Write a delivery of text files, keyed by (dataset, file name), and return the folder path."""
    for (dataset, name), lines in files.items():
        (folder / dataset).mkdir(parents=True, exist_ok=True)
        (folder / dataset / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def local_path(folder: Folder) -> Path:
    """Return the filesystem path of a folder in the local test session."""
    return Path(folder.path.removeprefix("file:"))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, rounding doubles in the sort key to ignore floating-point error."""

    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for doubles."""
    actual = (
        collect_sorted(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected = (
        collect_sorted(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> int:
    """Assert that the DataFrame matches the DuckDB query's schema and rows, and return the row count."""
    columns, expected = run_sql(folder, query)
    assert df.dtypes == columns
    assert_same_rows(df, expected)
    return len(expected)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
