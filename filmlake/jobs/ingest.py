"""Load delivered CSV files into staging tables, tracking the status of every line.

Each line is read, parsed and written in a single pass with no shuffle. Only rejected lines are then
numbered, and stored with their raw text and error status in ``<table>_rejects``. A reload overwrites both tables.
"""

import logging
from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.jobs.parallel import run_concurrently
from filmlake.operators.lists import union_tagged
from filmlake.sources.csv_lines import (
    ERROR_STATUSES,
    LOADED,
    SKIPPED,
    SOURCE_LINE,
    infer_columns,
    parse_lines,
)
from filmlake.sources.datasets import (
    MAIN_DATASETS,
    NAME_BASICS,
    REGIONAL_DATASETS,
    REGIONAL_FILMS,
    TITLE_BASICS,
    TITLE_PRINCIPALS,
    Dataset,
)
from filmlake.sources.delivery import Delivery, DeliverySource, open_delivery
from filmlake.storage.namespace import Labels, Namespace, Target, open_namespace

log = logging.getLogger(__name__)

REJECT_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "status": "string",
    "line_text": "string",
}
SAMPLE_ROWS = 5


def load_dataset(
    delivery: Delivery,
    dataset: Dataset,
    staging: Namespace,
    *,
    table: str | None = None,
    labels: Labels | None = None,
) -> DataFrame:
    """Load one dataset into ``table``, which defaults to the dataset's table name.

    Returns every line as stored, with its source metadata, ``status`` and the dataset's columns.
    """
    table = table or dataset.table_name
    source_columns = f"`{SOURCE_LINE}`.*"
    parsed_df = parse_lines(delivery.lines(dataset), dataset)
    is_loaded = F.col(SOURCE_LINE)["status"] == LOADED
    with staging.replace_with_part(
        table, parsed_df, is_loaded, dataset.columns, labels=labels
    ) as (loaded_df, excluded_df):
        lines = loaded_df.unionByName(excluded_df)
        rejected_df = delivery.numbered(
            _filter_data_lines(excluded_df.select(source_columns)),
            lines.select(source_columns),
        )
        staging.replace(f"{table}_rejects", rejected_df, REJECT_COLUMNS)
    return lines.select(source_columns, *dataset.columns)


def load_datasets(
    delivery: Delivery,
    datasets: Sequence[Dataset],
    staging: Namespace,
    *,
    labels: Labels | None = None,
) -> dict[str, DataFrame]:
    """Load datasets concurrently, log each table's row count and sample rows, and return the lines by dataset name."""

    def load(dataset: Dataset) -> DataFrame:
        lines = load_dataset(delivery, dataset, staging, labels=labels)
        if dataset.columns:
            staged_df = staging.read(dataset.table_name)
            sample = "".join(
                f"\n  {row.asDict()}" for row in staged_df.head(SAMPLE_ROWS)
            )
            log.info(
                "%s holds %d rows%s",
                staging.qualified(dataset.table_name),
                staged_df.count(),
                sample,
            )
        return lines

    results = run_concurrently(
        delivery.spark, (partial(load, dataset) for dataset in datasets)
    )
    return {
        dataset.name: lines for dataset, lines in zip(datasets, results, strict=True)
    }


def record_skipped_files(
    delivery: Delivery, loaded_datasets: Collection[Dataset], staging: Namespace
) -> None:
    """Warn about files skipped when loading these datasets and record them in the ``skipped_files`` table."""
    reasons = delivery.left_out(loaded_datasets)
    if reasons:
        log.warning(
            "not loaded: %s",
            ", ".join(f"{path} ({reason})" for path, reason in reasons.items()),
        )
    columns = {
        "path": pa.array(list(reasons), pa.string()),
        "reason": pa.array(list(reasons.values()), pa.string()),
    }
    staging.replace(
        "skipped_files", staging.spark.createDataFrame(pa.table(columns)).coalesce(1)
    )


def count_lines_by_status(lines_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Count loaded lines and lines with each error status, per dataset returned by :func:`load_datasets`."""
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in (LOADED, *ERROR_STATUSES)
    ]
    return union_tagged(
        {name: lines.agg(*counts) for name, lines in lines_by_dataset.items()},
        "dataset",
    )


def ingest_main_catalogue(
    spark: SparkSession, source: DeliverySource, staging: Target = None
) -> DataFrame:
    """Stage the five main catalogue datasets and return line counts by status."""
    delivery = open_delivery(spark, source)
    staging = open_namespace(spark, staging, "main_staging")
    lines_by_dataset = load_datasets(delivery, MAIN_DATASETS, staging)
    record_skipped_files(delivery, MAIN_DATASETS, staging)
    return count_lines_by_status(lines_by_dataset)


def ingest_regional_catalogue(
    spark: SparkSession, source: DeliverySource, staging: Target = None
) -> DataFrame:
    """Stage the three regional datasets with sanitized column names and return each film line with its status."""
    delivery = open_delivery(spark, source)
    staging = open_namespace(spark, staging, "regional_staging")
    lines = load_datasets(delivery, REGIONAL_DATASETS, staging)[REGIONAL_FILMS.name]
    record_skipped_files(delivery, REGIONAL_DATASETS, staging)
    films_df = delivery.numbered(_filter_data_lines(lines), lines)
    return films_df.select("file_name", "line_no", "status", *REGIONAL_FILMS.columns)


def load_title_file(
    spark: SparkSession, source: DeliverySource, staging: Target = None
) -> DataFrame:
    """Stage the title files, reading the null marker as null and allowing missing trailing fields.

    Returns every line with its status and fields.
    """
    return _load_single_dataset(spark, source, TITLE_BASICS, staging)


def load_credit_file(
    spark: SparkSession, source: DeliverySource, staging: Target = None
) -> DataFrame:
    """Stage the credit files with strict parsing, preserving both quoted and unquoted JSON fields.

    Returns every line with its status and fields.
    """
    return _load_single_dataset(spark, source, TITLE_PRINCIPALS, staging)


def load_name_file_positional(
    spark: SparkSession, source: DeliverySource, staging: Target = None
) -> DataFrame:
    """Stage the people files as strings with positional column names and return the loaded lines."""
    lines = _load_single_dataset(spark, source, NAME_BASICS.positional(), staging)
    return lines.filter(F.col("status") == LOADED).drop("status")


def infer_csv_schemas(spark: SparkSession, source: DeliverySource) -> DataFrame:
    """Infer the column names and types of every delivered dataset from its header and all its values."""
    return infer_columns(open_delivery(spark, source).lines())


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("status") != SKIPPED)


def _load_single_dataset(
    spark: SparkSession, source: DeliverySource, dataset: Dataset, staging: Target
) -> DataFrame:
    lines = load_dataset(
        open_delivery(spark, source), dataset, open_namespace(spark, staging, "staging")
    )
    return _filter_data_lines(lines).select("line_id", "status", *dataset.columns)
