"""Message passing between members and groups: PageRank and label propagation."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.graph.layout import fixed_layout_session, sender
from filmlake.operators.graph.parts import (
    collect_route_values,
    make_partitioner,
    receiver,
    with_anchors,
)
from filmlake.operators.integrity import count_by
from filmlake.operators.skew import HotKeys
from filmlake.storage.scratch import Scratch

# Iterations between checkpoints that truncate the lineage of label tallies and ranks, respectively.
_ITERATIONS_PER_SAVE = 12
_RANK_CHECKPOINT_INTERVAL = 4


def page_rank(links: DataFrame, *, iterations: int, damping: float) -> DataFrame:
    """Compute each member's ``rank``, starting at 1. Rank is split evenly from members to groups and back."""
    result = Scratch(links.sparkSession, "member_values")
    with Scratch(fixed_layout_session(links), "iterations") as scratch:
        links = scratch.save(links)
        # The partitioned strategy cannot split a hot group, and its routes require non-null endpoints.
        null_key_links = links.filter(
            F.col("member").isNull() | F.col("group").isNull()
        )
        compute_ranks = (
            _page_rank_by_partition
            if null_key_links.isEmpty() and not HotKeys.find(links, ["group"])
            else _page_rank_by_edge
        )
        return compute_ranks(links, iterations, damping, scratch, result)


def propagate_labels(links: DataFrame, *, regular_degree: int) -> DataFrame:
    """Compute each member's community ``label``. Groups and members alternately adopt their neighbours' top label.

    With unweighted voting, a few hub members would dominate the graph. A node with more than
    ``regular_degree`` links therefore splits a fixed vote weight across them, and each vote is discounted
    by the fraction that came from the receiving neighbour. Votes are integers and ties are broken by
    hash, so the result does not depend on partitioning.

    Runs until no label changes. Labels cannot oscillate: only one side updates at a time, and each update
    either increases the total weight of links whose endpoints agree, or picks a label that wins the tie-break.

    Each side caches its tallies, and only nodes whose label changed send vote deltas. The many late
    iterations, in which few labels change, therefore shuffle very little data.
    """
    result = Scratch(links.sparkSession, "member_values")
    with Scratch(fixed_layout_session(links), "iterations") as scratch:
        links = scratch.save(links)
        changes = count_by(links, "member", "degree").withColumns(
            {"label": F.col("member"), "earlier": F.lit(None)}
        )
        with (
            sender(links, "member") as send_from_members,
            sender(links, "group") as send_from_groups,
            _Tallies(links, "group", regular_degree, scratch) as group_tallies,
            _Tallies(links, "member", regular_degree, scratch) as member_tallies,
        ):
            for iteration in count():
                if iteration and iteration % _ITERATIONS_PER_SAVE == 0:
                    group_tallies.save()
                    member_tallies.save()
                # Initial member labels did not come from a tally, so all members revote after their first update.
                changes = group_tallies.elect(
                    send_from_members(changes), anew=iteration == 1
                )
                if iteration and changes.isEmpty():
                    return result.save(member_tallies.labels())
                changes = member_tallies.elect(send_from_groups(changes))


class _Tallies:
    """Current and previous vote totals per node and label, for one side of the bipartite graph.

    Totals are partitioned by node and cached. A hot node's labels are salted across several slices.
    """

    def __init__(
        self, links: DataFrame, node: str, regular_degree: int, scratch: Scratch
    ):
        self._node = node
        self._regular_degree = regular_degree
        self._scratch = scratch
        self._hot = HotKeys.find(links, [node])
        self._rows: DataFrame | None = None

    def __enter__(self) -> "_Tallies":
        return self

    def __exit__(self, *exc_info) -> None:
        self._hold(None)

    def elect(self, messages: DataFrame, *, anew: bool = False) -> DataFrame:
        """Move neighbours' votes from ``earlier`` to ``label`` and return the nodes whose winning label changed."""
        keys = [self._node, "slice", "label"]
        votes = self._moved_votes(messages)
        if self._rows is not None:
            previous = self._rows.filter(F.col("votes") > 0).withColumn(
                "earlier_votes", F.col("votes")
            )
            votes = votes.unionByName(
                previous.withColumns({"votes": F.lit(0), "voters": F.lit(0)})
                if anew
                else previous
            )
        totals = (
            F.sum(name).alias(name) for name in ("votes", "voters", "earlier_votes")
        )
        tallies = votes.groupBy(*keys).agg(*totals).persist()
        try:
            return self._scratch.save(
                self._winners(
                    tallies, ~F.col("best.label").eqNullSafe(F.col("earlier.label"))
                )
            )
        finally:
            self._hold(tallies)

    def labels(self) -> DataFrame:
        """Return every node with its current winning label."""
        return self._winners(self._rows, F.lit(True)).select(self._node, "label")

    def save(self) -> None:
        """Checkpoint the tallies so that a lost partition is not recomputed from the first iteration."""
        self._hold(
            self._scratch.save(self._rows.drop("earlier_votes")).repartition(
                self._node, "slice"
            )
        )

    def _hold(self, rows: DataFrame | None) -> None:
        if self._rows is not None:
            self._rows.unpersist()
        self._rows = rows

    def _moved_votes(self, messages: DataFrame) -> DataFrame:
        degree = F.col("degree")
        weight = (
            1000 * (1 - 1 / degree) * F.least(F.lit(1), self._regular_degree / degree)
        ).cast("bigint") + 1
        deltas = (
            F.struct(
                F.col(label_col).alias("label"),
                (sign * weight).alias("votes"),
                F.lit(sign).alias("voters"),
            )
            for label_col, sign in (("label", 1), ("earlier", -1))
        )
        votes = messages.select(self._node, F.inline(F.array(*deltas))).filter(
            F.col("label").isNotNull()
        )
        if self._hot:
            hot_key_votes = (
                votes.filter(self._hot.is_hot())
                .groupBy(self._node, "label")
                .sum("votes", "voters")
            )
            votes = votes.filter(~self._hot.is_hot()).union(hot_key_votes)
        partitioned = votes.withColumn(
            "slice", self._hot.slice_by(F.xxhash64("label"))
        ).repartition(self._node, "slice")
        return partitioned.withColumn("earlier_votes", F.lit(0))

    def _winners(self, tallies: DataFrame, condition: Column) -> DataFrame:
        def get_top_label(votes_col: str) -> Column:
            return F.max(
                F.when(
                    F.col(votes_col) > 0,
                    F.struct(votes_col, F.xxhash64(self._node, "label"), "label"),
                )
            )

        slices = tallies.groupBy(self._node, "slice").agg(
            F.sum("voters").alias("degree"),
            get_top_label("votes").alias("best"),
            get_top_label("earlier_votes").alias("earlier"),
        )
        nodes = slices.filter(condition | self._hot.is_hot()).groupBy(self._node)
        nodes = nodes.agg(
            F.sum("degree").alias("degree"),
            *(F.max(name).alias(name) for name in ("best", "earlier")),
        )
        return nodes.filter(condition).select(
            self._node, "degree", "best.label", F.col("earlier.label").alias("earlier")
        )


def _page_rank_by_partition(
    links: DataFrame, iterations: int, damping: float, scratch: Scratch, result: Scratch
) -> DataFrame:
    """Run PageRank with partition-local aggregation. Each iteration shuffles two values per route, none per link."""
    partition_key = make_partitioner(links)
    links = scratch.save(
        with_anchors(links).select(
            "member", "group", partition_key("anchor").alias("part")
        )
    )
    # The session is private to this computation. Let rows co-partitioned by part or home join without a shuffle.
    links.sparkSession.conf.set(
        "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )
    links = links.repartition("part").sortWithinPartitions("part", "group").persist()
    member_window = Window.partitionBy("home", "member")
    group_window = Window.partitionBy("part", "group")

    def aggregate_by_route(df: DataFrame, agg_expr: Column) -> DataFrame:
        return (
            df.groupBy("part", "member")
            .agg(agg_expr.alias("value"))
            .withColumn("home", partition_key("member"))
        )

    try:
        routes = (
            aggregate_by_route(links, F.count("*"))
            .repartition("home")
            .withColumn("degree", F.sum("value").over(member_window))
        )
        sorted_routes = F.sort_array(
            F.collect_list(F.struct("member", "degree"))
        ).alias("routes")
        routing_table = routes.groupBy("home", "part").agg(sorted_routes)
        routing_table = scratch.save(
            routing_table.select("home", "part", "routes.member", "routes.degree")
        )
        with (
            receiver(routing_table, "part") as receive_at_part,
            receiver(routing_table, "home") as receive_at_home,
        ):
            initial_ranks = routing_table.select(
                "home",
                "part",
                F.array_repeat(F.lit(1.0), F.size("degree")).alias("value"),
            )
            ranks = receive_at_home(initial_ranks).withColumnRenamed("value", "rank")
            for iteration in range(iterations):
                contributions = collect_route_values(
                    ranks.withColumn("value", F.col("rank") / F.col("degree"))
                )
                if iteration and iteration % _RANK_CHECKPOINT_INTERVAL == 0:
                    contributions = scratch.save(contributions)
                messages = links.join(
                    receive_at_part(contributions).hint("shuffle_hash"),
                    ["part", "member"],
                )
                partial_sums = aggregate_by_route(
                    messages.withColumn("payout", F.avg("value").over(group_window)),
                    F.sum("payout"),
                )
                incoming_rank = F.sum("value").over(member_window)
                ranks = receive_at_home(collect_route_values(partial_sums)).withColumn(
                    "rank", (1 - damping) + damping * incoming_rank
                )
            return result.save(
                ranks.groupBy("home", "member")
                .agg(F.max("rank").alias("rank"))
                .drop("home")
            )
    finally:
        links.unpersist()


def _page_rank_by_edge(
    links: DataFrame, iterations: int, damping: float, scratch: Scratch, result: Scratch
) -> DataFrame:
    """Run PageRank with per-link messages. This shuffles more but can split a group of any size across tasks."""
    members = count_by(links, "member", "degree").withColumn("rank", F.lit(1.0))
    contribution = F.col("rank") / F.col("degree")
    new_rank = (1 - damping) + damping * F.sum("payout")
    with (
        sender(links, "member") as send_from_members,
        sender(links, "group") as send_from_groups,
    ):
        for iteration in range(iterations):
            if iteration and iteration % _RANK_CHECKPOINT_INTERVAL == 0:
                members = scratch.save(members)
            groups = (
                send_from_members(members)
                .groupBy("group")
                .agg(F.avg(contribution).alias("payout"))
            )
            members = (
                send_from_groups(groups)
                .groupBy("member")
                .agg(F.count("*").alias("degree"), new_rank.alias("rank"))
            )
        return result.save(members.drop("degree"))
