"""Top-k and latest-record selection without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.joins import Key, key_columns
from filmlake.operators.skew import shuffle_partitions


def top_per_group(
    df: DataFrame,
    group_by: Key,
    order_by: Sequence[Column | str],
    k: int,
    *,
    rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``rank_col``. ``order_by`` must break all ties.

    For ``k`` up to the window group limit threshold, Spark keeps only each task's top rows before the
    shuffle. Above it, groups are first salted into buckets that are ranked separately.
    """
    group_by = key_columns(group_by)

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df,
            *group_by,
            F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(df)))
        )
    return take_top_k(df, *group_by).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def latest_per_key(df: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task reduces its keys before the shuffle.
    """
    key = key_columns(key)
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(*df.columns)
