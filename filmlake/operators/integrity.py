"""Primary key, foreign key and functional dependency checks.

Every check aggregates by value first, so skew adds no cost, even when a single value accounts
for a third of a table.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import Key, with_join_hint, key_columns
from filmlake.operators.lists import union_tagged


def total(counts: Column | str) -> Column:
    """Build a sum aggregate that returns 0 instead of null when there are no values."""
    return F.coalesce(F.sum(counts), F.lit(0))


def count_by(df: DataFrame, key: Key, count_col: str = "n_rows") -> DataFrame:
    """Count rows per key, treating null as a value."""
    return df.groupBy(*key_columns(key)).agg(F.count("*").alias(count_col))


def check_key(df: DataFrame, key: Key) -> DataFrame:
    """Return one row of uniqueness and null metrics for a candidate key.

    ``n_rows`` counts all rows and ``n_null`` those with a null in the key. ``n_keys`` counts distinct
    keys including those containing nulls, while ``n_distinct`` excludes them.
    """
    has_null = reduce(or_, (F.col(name).isNull() for name in key_columns(key)))
    return count_by(df, key).agg(
        total("n_rows").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(~has_null).alias("n_distinct"),
        total(F.when(has_null, F.col("n_rows"))).alias("n_null"),
    )


def find_duplicate_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return the keys that occur more than once, with their counts in ``n_rows``."""
    return count_by(df, key).filter(F.col("n_rows") > 1)


def find_orphan_keys(
    children: Mapping[str, DataFrame],
    parent: DataFrame,
    key: str,
    *,
    as_not_in: bool = False,
) -> DataFrame:
    """Return the non-null keys missing from the parent, with one row count column per child table.

    All children are aggregated together, so the parent is read once. Null parent keys are ignored.
    ``as_not_in`` applies SQL ``NOT IN`` semantics instead, where a null parent key makes the result
    empty, but avoids the broadcast that Spark needs for ``NOT IN``.
    """
    child_keys = union_tagged(
        {name: df.select(key) for name, df in children.items()}, "_child"
    )
    counts = child_keys.groupBy(key).agg(
        *(F.count_if(F.col("_child") == name).alias(name) for name in children)
    )
    parent_keys = parent.select(key).distinct()
    orphans = counts.join(with_join_hint(parent_keys), key, "left_anti").filter(
        F.col(key).isNotNull()
    )
    return (
        orphans.filter(~parent_keys.filter(F.col(key).isNull()).exists())
        if as_not_in
        else orphans
    )


def check_dependency(df: DataFrame, determinant: Key, dependent: Key) -> DataFrame:
    """Return one row reporting whether a functional dependency holds, treating null as a value.

    ``n_groups`` counts determinant values and ``n_violating`` those with multiple dependent values.
    """
    value = F.struct(*key_columns(dependent))
    groups = df.groupBy(*key_columns(determinant)).agg(
        (F.min(value) != F.max(value)).alias("violating")
    )
    counts = groups.agg(
        F.count("*").alias("n_groups"), F.count_if("violating").alias("n_violating")
    )
    return counts.withColumn("holds", F.col("n_violating") == 0)


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with ``n_unchanged``, ``n_removed`` and ``n_added``, counting duplicates individually.

    Identically bucketed tables are compared without a shuffle.
    """
    # A union preserves bucketing only if the columns no longer have table qualifiers.
    names = [f"value_{i}" for i in range(len(before.columns))]
    before, after = before.toDF(*names), after.select(*before.columns).toDF(*names)
    combined = before.withColumn("_after", F.lit(False)).unionByName(
        after.withColumn("_after", F.lit(True))
    )
    n_before = F.count_if(~F.col("_after"))
    n_after = F.count_if("_after")
    n_unchanged = F.least(n_before, n_after)
    metrics = {
        "n_unchanged": n_unchanged,
        "n_removed": n_before - n_unchanged,
        "n_added": n_after - n_unchanged,
    }
    per_row = combined.groupBy(*before.columns).agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    return per_row.agg(*(total(name).alias(name) for name in metrics))
