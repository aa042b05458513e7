"""Staging table profiling: row counts, missing values and candidate keys."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.dates import UNKNOWN_MONTH_CODE
from filmlake.functions.text import NULL_MARKER
from filmlake.operators.lists import union_tagged
from filmlake.operators.profiling import (
    count_missing,
    discover_keys,
    estimate_cardinality,
)
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.plans.regional import NONE, UNKNOWN
from filmlake.sources.datasets import MAIN_DATASETS, STAGED_DATASETS, Dataset

# Sentinel strings that the sources use for missing values, keyed by the output column that counts them.
MISSING_VALUE_MARKERS = {
    "n_marker": [NULL_MARKER],
    "n_empty": [""],
    "n_placeholder": [NONE, UNKNOWN, UNKNOWN_MONTH_CODE],
}


def staging_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each staging table as a sanity check after a load."""
    return _profile_tables(
        spark, source, STAGED_DATASETS, lambda df: df.agg(F.count("*").alias("n_rows"))
    )


def profile_missing_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values in every staging column, broken down by how the sources represent them."""
    return _profile_tables(
        spark,
        source,
        STAGED_DATASETS,
        lambda df: count_missing(df, MISSING_VALUE_MARKERS),
    )


def discover_staging_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each column of the main staging tables is a candidate key, using exact counts."""
    return _profile_tables(spark, source, MAIN_DATASETS, discover_keys)


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of every main staging column to shortlist candidate keys on very large loads."""
    return _profile_tables(spark, source, MAIN_DATASETS, estimate_cardinality)


def _profile_tables(
    spark: SparkSession,
    source: Source,
    datasets: Iterable[Dataset],
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    catalogue = open_catalogue(spark, source)
    return union_tagged(
        {dataset.name: profile(catalogue.staged(dataset)) for dataset in datasets},
        "table_name",
    )
