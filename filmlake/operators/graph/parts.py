"""Graph partitioning that keeps each group in one partition to reduce shuffle volume.

Groups that share members are co-located in one partition (``part``), and each member has a ``home`` partition.
One route connects a member's home to each part where it has links, regardless of how many. The partition
assignment affects only performance, never results.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.integrity import count_by
from filmlake.operators.joins import lookup_join
from filmlake.operators.skew import shuffle_partitions

# Members above this degree are a weak signal for which groups should be co-located.
_MAX_ANCHORING_DEGREE = 200


def make_partitioner(df: DataFrame) -> Callable[[str], Column]:
    """Return a function that hashes a column evenly to small integer keys, each in a different shuffle partition."""
    n_partitions = shuffle_partitions(df)
    ids_by_partition = df.sparkSession.range(10 * n_partitions).groupBy(
        F.pmod(F.hash("id"), F.lit(n_partitions))
    )
    keys = sorted(
        row.key for row in ids_by_partition.agg(F.min("id").alias("key")).collect()
    )
    key_array = F.lit(keys).cast("array<bigint>")
    return lambda column: F.get(
        key_array, F.pmod(F.xxhash64(column), F.lit(len(keys))).cast("int")
    )


def with_anchors(links: DataFrame) -> DataFrame:
    """Add an ``anchor`` key that is constant within a group and usually shared by groups with the same members.

    Each group's anchor is initialised from its highest-degree eligible member. Members, and then groups, adopt
    the most frequent anchor among their neighbours.
    """
    is_eligible = F.col("guides")
    group_window = Window.partitionBy("group")
    df = lookup_join(links, count_by(links, "member", "degree"), "member")
    df = df.withColumn("guides", F.col("degree") <= _MAX_ANCHORING_DEGREE)
    max_degree_member = F.max(
        F.when(is_eligible, F.struct("degree", F.hash("member").alias("anchor")))
    )
    df = df.withColumn("anchor", max_degree_member.over(group_window)["anchor"])
    for window in (
        Window.partitionBy("member", F.when(~is_eligible, F.col("group"))),
        group_window,
    ):
        df = df.withColumn(
            "anchor",
            F.mode(F.when(is_eligible, F.col("anchor")), deterministic=True).over(
                window
            ),
        )
    return df.select(
        "member", "group", F.coalesce("anchor", F.hash("group")).alias("anchor")
    )


def collect_route_values(routes: DataFrame) -> DataFrame:
    """Collect each route's ``value`` into one array per ``home`` and ``part``, sorted by member."""
    sorted_routes = F.sort_array(F.collect_list(F.struct("member", "value")))
    return routes.groupBy("home", "part").agg(sorted_routes["value"].alias("value"))


@contextmanager
def receiver(
    addresses: DataFrame, end: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that shuffles :func:`collect_route_values` arrays by ``end`` and pairs values with members.

    ``addresses`` is the routing table, with ``member`` and ``degree`` arrays in the same order as the values.
    It is partitioned by ``end`` and cached, so member ids are not reshuffled.
    """
    routing_table = addresses.repartition(end).persist()

    def receive(route_values: DataFrame) -> DataFrame:
        joined = routing_table.join(
            route_values.repartition(end).hint("shuffle_hash"), ["home", "part"]
        )
        return joined.select(
            "home", "part", F.inline(F.arrays_zip("member", "degree", "value"))
        )

    try:
        yield receive
    finally:
        routing_table.unpersist()
