"""Column profiling statistics, each computed in a single table scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from filmlake.functions.quoting import sql_name, sql_text

# HyperLogLog sketches of 2**14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14
_SKETCH_BUCKETS = 512

Measures = Callable[[str, DataType], Mapping[str, str]]
"""Maps a column's quoted name and data type to the named SQL aggregates to compute for it."""


def profile_columns(rows: DataFrame, measures: Measures) -> DataFrame:
    """Return one row per column with ``column_name``, the table's ``n_rows`` and the ``measures`` aggregates."""
    return rows.agg(_build_column_profiles(rows, measures)).select(F.inline("profiles"))


def discover_keys(rows: DataFrame) -> DataFrame:
    """Count each column's distinct non-null values exactly; ``is_key`` flags unique columns with no nulls."""
    counts = profile_columns(
        rows, lambda column, _: {"n_distinct": f"count(DISTINCT {column})"}
    )
    return counts.withColumn("is_key", F.col("n_distinct") == F.col("n_rows"))


def estimate_cardinality(rows: DataFrame) -> DataFrame:
    """Count each column's nulls and estimate its cardinality, shuffling only sketches.

    Sketches are merged in two stages, because merging one from every scan task would overload a single task.
    """
    # Hash the values first, because sketches do not support doubles and ignore empty strings.
    names = map(sql_name, rows.columns)
    hashed = rows.selectExpr(
        *(f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in names)
    )

    def build_measures(column: str, _: DataType) -> dict[str, str]:
        return {
            "n_null": f"count(*) - count({column})",
            "sketch": f"hll_sketch_agg({column}, {SKETCH_PRECISION})",
        }

    buckets = hashed.withColumn(
        "_bundle", F.spark_partition_id() % _SKETCH_BUCKETS
    ).groupBy("_bundle")
    partial_profiles = buckets.agg(
        _build_column_profiles(hashed, build_measures)
    ).select(F.inline("profiles"))
    merged = partial_profiles.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )
    columns_df = rows.sparkSession.range(1).select(
        F.explode(F.lit(rows.columns)).alias("column_name")
    )
    return columns_df.join(merged, "column_name", "left").fillna(0)


def count_missing(rows: DataFrame, sentinels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count nulls in every column, each named group of ``sentinels`` in string columns, and zeros in numeric ones."""

    def build_measures(column: str, data_type: DataType) -> dict[str, str]:
        counts = {
            "n_null": f"count(*) - count({column})",
            **dict.fromkeys([*sentinels, "n_zero"], "0L"),
        }
        if isinstance(data_type, StringType):
            for name, values in sentinels.items():
                counts[name] = (
                    f"count_if({column} IN ({', '.join(map(sql_text, values))}))"
                )
        elif isinstance(data_type, NumericType):
            counts["n_zero"] = f"count_if({column} = 0)"
        return counts

    return profile_columns(rows, build_measures)


def _build_column_profiles(rows: DataFrame, measures: Measures) -> Column:
    """Build an aggregate that returns an array with one struct of metrics per column."""
    profiles = []
    for field in rows.schema:
        metrics = {"column_name": sql_text(field.name), "n_rows": "count(*)"}
        metrics.update(measures(sql_name(field.name), field.dataType))
        metrics_sql = ", ".join(f"{sql} AS {name}" for name, sql in metrics.items())
        profiles.append(F.expr(f"struct({metrics_sql})"))
    return F.array(*profiles).alias("profiles")
