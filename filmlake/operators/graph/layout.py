"""Stable partitioning and caching of links for iterative message passing."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators.skew import (
    HotKeys,
    input_bytes,
    needed_partitions,
    shuffle_partitions,
)
from filmlake.session import clone_session

_INPUT_BYTES_PER_PARTITION = 512 * 1024


def fixed_layout_session(links: DataFrame) -> SparkSession:
    """Clone the links' session with settings that make every shuffle produce the same partitions.

    Iterations rely on values being co-partitioned with the cached links. Adaptive query execution
    would coalesce partitions and replan after each of the many stages.
    """
    partitions_by_size = max(
        math.ceil(input_bytes(links) / _INPUT_BYTES_PER_PARTITION), 1
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(
                min(partitions_by_size, shuffle_partitions(links)),
                needed_partitions(links),
            )
        ),
        "spark.sql.adaptive.enabled": "false",
        # Reuse generated code across iterations instead of recompiling it.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return clone_session(links.sparkSession, settings)


@contextmanager
def sender(links: DataFrame, end: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins values to the links on the ``end`` column without reshuffling the links.

    The links are salted, partitioned and sorted once and then cached. A lost cache block is recomputed
    from the materialized links.
    """
    hot_keys = HotKeys.find(links, [end])
    join_keys = [end, "slice"] if hot_keys else [end]
    salted_links = (
        links.withColumn("slice", hot_keys.own_slice(links)) if hot_keys else links
    )
    cached_links = (
        salted_links.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )

    def send(values: DataFrame) -> DataFrame:
        return cached_links.hint("merge").join(
            values.withColumn("slice", hot_keys.every_slice()) if hot_keys else values,
            join_keys,
        )

    try:
        yield send
    finally:
        cached_links.unpersist()
