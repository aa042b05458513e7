"""Join planning helpers: broadcast eligibility, partition sizing and hot key detection."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.session import rebind_to_session, clone_session

# Sampling only determines which keys are salted. It never affects results.
_MAX_SAMPLE_FRACTION = 0.01
_SAMPLED_BYTES_PER_PARTITION = 256 * 1024
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 1000
# Salt buckets are hash-partitioned, so use several per partition's worth of rows to balance the load.
_SALTS_PER_PARTITION = 8
# A key with fewer input rows and matches than this cannot overload a task.
_MIN_HEAVY_LOAD = 1000

# The size Spark reports for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate expansion of rows in a sort or hash table, relative to Parquet and to shuffle files.
_MEMORY_PER_STORED_BYTE = 16
_MEMORY_PER_SHUFFLED_BYTE = 8


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the distinct tables that a DataFrame reads, without executing it.

    Spark's estimate for the whole plan multiplies sizes at every join, so only leaf node
    statistics are used. An input of unknown size is treated as very large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        {
            leaf.semanticHash(): int(leaf.computeStats().sizeInBytes())
            for leaf in inputs
        }.values()
    )


def fits_broadcast_threshold(rows: DataFrame, *, n_parts: int = 1) -> bool:
    """Return whether the total input size, divided by ``n_parts``, fits the broadcast threshold."""
    return input_bytes(rows) / n_parts <= _get_size_setting_bytes(
        rows, "spark.sql.autoBroadcastJoinThreshold"
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def parallel_tasks(rows: DataFrame) -> int:
    """Return the number of shuffle tasks that the session runs concurrently."""
    return min(
        shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def needed_partitions(*inputs: DataFrame, growth: int = 1) -> int:
    """Return the partition count that keeps each near the advisory size in memory, or 0 if Spark's default does.

    Spark never exceeds the session's partition count, and coalesces partitions by compressed size. ``growth``
    is the expansion factor of the rows relative to the inputs.
    """
    df = inputs[0]
    n_bytes = sum(map(input_bytes, inputs))
    n_required = math.ceil(
        n_bytes
        * growth
        * _MEMORY_PER_STORED_BYTE
        / _get_size_setting_bytes(df, _ADVISORY_SIZE)
    )
    return (
        n_required
        if n_required > parallel_tasks(df) and n_bytes < _UNKNOWN_BYTES
        else 0
    )


def with_scaled_shuffle_partitions(rows: DataFrame, *, growth: int = 1) -> DataFrame:
    """Rebind a DataFrame about to be written to a session with shuffles sized by :func:`needed_partitions`.

    Unlike repartitioning, this lets partial aggregation reduce hot keys before the shuffle.
    """
    if not (n_required := needed_partitions(rows, growth=growth)):
        return rows
    n_partitions = str(max(n_required, shuffle_partitions(rows)))
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        _ADVISORY_SIZE: str(
            math.ceil(
                _get_size_setting_bytes(rows, _ADVISORY_SIZE)
                / _MEMORY_PER_SHUFFLED_BYTE
            )
        ),
    }
    return rebind_to_session(clone_session(rows.sparkSession, settings), rows)


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Skewed join key values that are salted to distribute them across tasks.

    One side of a join salts its rows with :meth:`own_slice`, the other replicates its rows with
    :meth:`every_slice`, and the salt is added to the join key. All other keys get salt 0.
    """

    key_hash: Column
    slices: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Sample for keys that would each fill at least half of an average shuffle partition."""
        key_hash = _key_hash(rows, key)
        sample = (
            rows.select(*key)
            .sample(_sample_fraction(rows), seed=0)
            .select(key_hash.alias("key_hash"))
        )
        counts = (
            sample.rollup("key_hash")
            .count()
            .filter(F.col("count") >= _MIN_SAMPLED_ROWS)
        )
        top_counts = dict(
            counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
        )
        rows_per_partition = top_counts.pop(None, 0) / shuffle_partitions(rows)
        load_ratios = {
            value: count / rows_per_partition for value, count in top_counts.items()
        }
        return cls(
            key_hash,
            {
                value: _n_salt_buckets(ratio)
                for value, ratio in load_ratios.items()
                if ratio >= 0.5
            },
        )

    @classmethod
    def find_grids(
        cls, left: DataFrame, right: DataFrame, key: Sequence[str]
    ) -> tuple["HotKeys", "HotKeys"]:
        """Compute each side's salt counts for keys whose rows and matches would fill half an average partition.

        Keys are counted, not sampled: a key that is rare on each side can still produce most of the matches.
        Each key's salt grid is sized in proportion to its load and shaped to minimize row replication.
        """
        key_hash = _key_hash(left, key)
        n_partitions = shuffle_partitions(left)
        left_keys, right_keys = (
            df.select(key_hash.alias("key_hash")) for df in (left, right)
        )
        tagged = left_keys.withColumn("is_left", F.lit(True)).union(
            right_keys.withColumn("is_left", F.lit(False))
        )
        n_left = F.count_if("is_left") + 1.0
        n_right = F.count_if(~F.col("is_left")) + 1.0
        stats = tagged.groupBy("key_hash").agg(
            (n_left * n_right - 1).alias("load"), (n_left / n_right).alias("shape")
        )
        is_heavy = F.col("load") >= _MIN_HEAVY_LOAD
        # Every key contributes to the grand total (null hash); heavy keys also get their own group.
        rollup_key = F.explode(
            F.array_distinct(F.array(F.lit(None), F.when(is_heavy, F.col("key_hash"))))
        )
        loads = stats.withColumn("key_hash", rollup_key).groupBy("key_hash")
        loads = loads.agg(F.sum("load").alias("load"), F.max("shape"))
        top_loads = loads.orderBy(F.desc("load")).limit(2 * n_partitions + 1).collect()

        left_buckets, right_buckets = {}, {}
        for value, load, size_ratio in top_loads:
            if (
                value is not None
                and (load_ratio := n_partitions * load / top_loads[0].load) >= 0.5
            ):
                n_buckets = _n_salt_buckets(load_ratio)
                left_buckets[value] = min(
                    _next_power_of_two(math.sqrt(n_buckets * size_ratio)), n_buckets
                )
                right_buckets[value] = n_buckets // left_buckets[value]
        return cls(key_hash, left_buckets), cls(key_hash, right_buckets)

    def __bool__(self) -> bool:
        return bool(self.slices)

    def is_hot(self) -> Column:
        """Return whether the row's key has more than one salt bucket."""
        return self._slices_of_key() > 1

    def own_slice(self, rows: DataFrame, *, spread_copies: bool = False) -> Column:
        """Compute a row's salt from its values, so it is deterministic across task retries.

        With ``spread_copies``, the partition id is hashed too, which spreads duplicate rows across buckets.
        """
        extra_cols = [F.spark_partition_id()] if spread_copies else []
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if not re.search(r"\bmap<|\bvariant\b", dtype)
        ]
        return self.slice_by(F.xxhash64(*extra_cols, *hashable_cols))

    def slice_by(self, row_hash: Column) -> Column:
        """Compute a row's salt from a uniformly distributed number."""
        return F.pmod(row_hash, self._slices_of_key()).cast("int")

    def every_slice(self) -> Column:
        """Return a generator that replicates a row for every salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self._slices_of_key() - 1))

    def _slices_of_key(self) -> Column:
        n_buckets = F.lit(1)
        for n in sorted(set(self.slices.values())):
            hashes = sorted(value for value in self.slices if self.slices[value] == n)
            n_buckets = F.when(self.key_hash.isin(hashes), n).otherwise(n_buckets)
        return n_buckets


def _get_size_setting_bytes(rows: DataFrame, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", rows.sparkSession.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    # Equal keys must have the same hash on both sides of a join, even if their types differ.
    return F.xxhash64(
        *(
            F.col(field.name).try_cast(field.dataType)
            for field in rows.select(*key).schema
        )
    )


def _n_salt_buckets(load_ratio: float) -> int:
    return _next_power_of_two(load_ratio * _SALTS_PER_PARTITION)


def _next_power_of_two(value: float) -> int:
    """Round up to a power of two. This limits the distinct salt bucket counts, each of which adds a per-row check."""
    return 2 ** max(math.ceil(math.log2(value)), 0)


def _sample_fraction(rows: DataFrame) -> float:
    """Return a sample fraction sufficient to estimate each shuffle partition's load. It shrinks as input grows."""
    n_bytes = input_bytes(rows)
    if not 0 < n_bytes < _UNKNOWN_BYTES:
        return _MAX_SAMPLE_FRACTION
    return min(
        shuffle_partitions(rows) * _SAMPLED_BYTES_PER_PARTITION / n_bytes,
        _MAX_SAMPLE_FRACTION,
    )
