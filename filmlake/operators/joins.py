"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Most joins here follow a deduplication and do not qualify, so these operators salt hot keys
themselves. To detect hot keys, they eagerly sample any large input when called.

Join key columns have the same names on both sides, and null keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.skew import (
    HotKeys,
    fits_broadcast_threshold,
    needed_partitions,
    parallel_tasks,
    shuffle_partitions,
)
from filmlake.storage.scratch import Scratch, materialize

Key = str | Sequence[str]

_LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")
_SALT = "_slice"
_OTHER_SALT = "_other_slice"


def key_columns(key: Key) -> list[str]:
    """Normalize one or more column names to a list."""
    return [key] if isinstance(key, str) else list(key)


def materialize_with_stats(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize a DataFrame derived from large inputs, so join planning can use its actual size.

    Useful when the result is read twice or is likely small enough to broadcast, which avoids
    shuffling the other side of a join. A DataFrame with small inputs is returned unchanged.
    """
    return (
        df
        if fits_broadcast_threshold(df)
        else (scratch or Scratch(df.sparkSession, "selection")).save(df)
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast, shuffle hash or sort-merge join hint to a table of unique keys, based on its size.

    Without a hint, Spark may push a semi or anti join below an aggregation, expecting to
    broadcast, and then fall back to shuffling the raw, skewed rows at run time.
    """
    return (
        F.broadcast(df) if fits_broadcast_threshold(df) else _with_shuffle_join_hint(df)
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: Key) -> DataFrame:
    """Filter a large ``df`` to the keys of a small ``keys_df`` before any shuffle; otherwise return it unchanged."""
    if fits_broadcast_threshold(df) or not fits_broadcast_threshold(keys_df):
        return df
    key = key_columns(on)
    return df.join(F.broadcast(keys_df.select(*key).distinct()), key, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    The lookup table is broadcast if it fits the threshold. If only ``df`` fits, its keys filter the
    lookup table before the shuffle. Otherwise hot keys are salted; ``keys_like`` provides a cheaper
    DataFrame to sample for them, such as the raw input that ``df`` is derived from.
    """
    key = _validate_lookup_key(on, how)
    if fits_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    if fits_broadcast_threshold(df):
        return df.join(prefilter_by_keys(lookup_df, df, key), key, how)
    return shuffle_lookup_join(df, lookup_df, key, how, keys_like=keys_like)


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`lookup_join` without broadcasting, for a lookup table that scales with ``df``."""
    key = _validate_lookup_key(on, how)
    hot_keys = HotKeys.find(df if keys_like is None else keys_like, key)
    df, lookup_df, salt_cols = _salt_join_sides(df, lookup_df, key, hot_keys)
    return df.join(_with_shuffle_join_hint(lookup_df), [*key, *salt_cols], how).drop(
        *salt_cols
    )


def distinct_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Key, how: str = "inner"
) -> DataFrame:
    """Perform a :func:`lookup_join` on the distinct rows of ``df``, in a single shuffle where possible.

    The join already co-locates duplicates, so deduplication runs after it. Deduplicating first is
    only necessary when the duplicates of a single row are enough to cause skew.
    """
    key = _validate_lookup_key(on, how)
    if fits_broadcast_threshold(lookup_df):
        return lookup_join(df, lookup_df, key, how).distinct()
    if fits_broadcast_threshold(df):
        return lookup_join(df.distinct(), lookup_df, key, how)
    hot_keys = HotKeys.find(df, key)
    if hot_keys and HotKeys.find(df, df.columns):
        return lookup_join(df.distinct(), lookup_df, key, how, keys_like=df)
    df, lookup_df, salt_cols = _salt_join_sides(
        df, lookup_df, key, hot_keys, spread_copies=False
    )
    if not hot_keys:
        lookup_df = _repartition_for_join(lookup_df, df, key)
    return (
        df.join(with_join_hint(lookup_df), [*key, *salt_cols], how)
        .distinct()
        .drop(*salt_cols)
    )


def distinct_partitioned_by(df: DataFrame, on: Key) -> DataFrame:
    """Deduplicate rows, leaving them partitioned by a key for downstream steps unless that key is skewed.

    The partition count scales with the input to keep each task's hash tables bounded.
    """
    key = key_columns(on)
    if fits_broadcast_threshold(df):
        return df.distinct()
    n_partitions = needed_partitions(df)
    if HotKeys.find(df, key):
        key = df.columns
        if not n_partitions or HotKeys.find(df, key):
            return df.distinct()
    return df.repartition(n_partitions or parallel_tasks(df), *key).distinct()


def semi_join(
    df: DataFrame, parent: DataFrame, on: Key, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key exists in ``parent``. Duplicate parent keys cause no fan-out."""
    parent_keys = parent.select(*key_columns(on)).distinct()
    return lookup_join(df, parent_keys, on, "left_semi", keys_like=keys_like).select(
        *df.columns
    )


def anti_join(df: DataFrame, parent: DataFrame, on: Key) -> DataFrame:
    """Return the rows whose key is missing from ``parent``. Unlike ``NOT IN``, this ignores null parent keys."""
    return lookup_join(
        df, parent.select(*key_columns(on)).distinct(), on, "left_anti"
    ).select(*df.columns)


def drop_orphans(df: DataFrame, parent: DataFrame, on: Key) -> DataFrame:
    """Filter like :func:`semi_join`, but avoid shuffling the rows if the orphan keys can be broadcast."""
    key = key_columns(on)
    orphan_keys = (
        df.select(*key)
        .distinct()
        .join(with_join_hint(parent.select(*key).distinct()), key, "left_anti")
    )
    orphan_keys = materialize_with_stats(orphan_keys)
    if not fits_broadcast_threshold(orphan_keys):
        return semi_join(df, parent, key)
    return anti_join(df.dropna(subset=key), orphan_keys, key)


def pair_up(left: DataFrame, right: DataFrame, on: Key) -> DataFrame:
    """Perform a many-to-many inner join that handles high fan-out and skew on either side.

    Large inputs are materialized and their keys counted. Hot keys are salted on both sides, so no task gets
    all of a key's matches. Use this only when the matched pairs are the result, and reduce both sides first.
    """
    key = key_columns(on)
    if fits_broadcast_threshold(left) and fits_broadcast_threshold(right):
        # Even small inputs can produce too many matches for the single task Spark would use.
        return left.repartition(parallel_tasks(left)).join(F.broadcast(right), key)
    left, right = (
        materialize(side.dropna(subset=key), "join_side") for side in (left, right)
    )
    left_hot, right_hot = HotKeys.find_grids(left, right, key)
    if not left_hot:
        return left.join(_repartition_for_join(right, left, key), key)
    n_partitions = max(needed_partitions(left, right), shuffle_partitions(left))

    def add_salts(
        df: DataFrame, own_salt: tuple[str, HotKeys], other_salt: tuple[str, HotKeys]
    ) -> DataFrame:
        # Materialized rows have a stable order, so a retried task assigns the same ids.
        salted = df.withColumn(
            own_salt[0],
            own_salt[1].slice_by(F.xxhash64(F.monotonically_increasing_id())),
        )
        # An explicit partition count stops Spark from coalescing partitions whose input is small.
        return salted.withColumn(
            other_salt[0], other_salt[1].every_slice()
        ).repartition(n_partitions, *salted_key)

    salted_key = [*key, _SALT, _OTHER_SALT]
    l_salt = (_SALT, left_hot)
    r_salt = (_OTHER_SALT, right_hot)
    return (
        add_salts(left, l_salt, r_salt)
        .join(add_salts(right, r_salt, l_salt), salted_key)
        .drop(_SALT, _OTHER_SALT)
    )


def _repartition_for_join(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Repartition one side of a join for the combined input size. Spark shuffles the other side to match."""
    if not (n_required := needed_partitions(df, other)):
        return df
    return df.repartition(max(n_required, shuffle_partitions(df)), *key)


def _with_shuffle_join_hint(df: DataFrame) -> DataFrame:
    return df.hint(
        "shuffle_hash"
        if fits_broadcast_threshold(df, n_parts=shuffle_partitions(df))
        else "merge"
    )


def _validate_lookup_key(on: Key, how: str) -> list[str]:
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"a lookup cannot be a {how} join")
    return key_columns(on)


def _salt_join_sides(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    hot_keys: HotKeys,
    *,
    spread_copies: bool = True,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join, salted if there are hot keys, and the names of the added join key columns."""
    if not hot_keys:
        return df, lookup_df, []
    salt = hot_keys.own_slice(df, spread_copies=spread_copies)
    lookup_df = _repartition_for_join(
        lookup_df.withColumn(_SALT, hot_keys.every_slice()), df, [*key, _SALT]
    )
    return df.withColumn(_SALT, salt), lookup_df, [_SALT]
