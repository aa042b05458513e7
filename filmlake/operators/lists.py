"""Helpers for exploding delimited lists and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.text import list_entries, trim_whitespace


def explode_list(
    rows: DataFrame,
    list_col: str,
    item_col: str,
    *,
    missing: Sequence[str] = (),
    once: bool = False,
    position: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Explode the comma-separated ``list_col`` into one row per item in ``item_col``. A null list yields no rows.

    Items are trimmed, and those that are empty or in ``missing`` are dropped. With ``literal``,
    only the list as a whole is trimmed and every item is kept verbatim. Set ``once`` to
    deduplicate items within each list. ``position`` names an extra column that records the
    order of the items.
    """
    other_cols = [name for name in rows.columns if name != list_col]
    items = (
        F.split(trim_whitespace(F.col(list_col)), ",")
        if literal
        else list_entries(F.col(list_col))
    )
    if once:
        items = F.array_distinct(items)
    generator = (
        F.posexplode(items).alias(position, item_col)
        if position
        else F.explode(items).alias(item_col)
    )
    exploded = rows.select(*other_cols, generator)
    return exploded if literal else exploded.filter(~F.col(item_col).isin("", *missing))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source in the leading column ``tag_col``."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
