"""Shortest path lengths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.graph.layout import fixed_layout_session, sender
from filmlake.operators.integrity import find_duplicate_keys
from filmlake.operators.joins import semi_join, lookup_join
from filmlake.storage.scratch import Scratch


def shortest_path_lengths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each member reachable from ``sources``, with its shortest distance as ``n_steps``.

    The links are partitioned once. Each iteration expands the frontier and writes only the members whose
    distance improved, until the frontier is empty. Shortcut edges from its endpoints cross an unbranched chain
    of any length in one iteration. Both inputs are read more than once and should be materialized.
    """
    result = Scratch(links.sparkSession, "steps")
    sources = sources.select("member").distinct()
    distance = F.col("n_steps")
    with Scratch(fixed_layout_session(links), "search") as scratch:
        with Scratch(links.sparkSession, "chains") as chain_scratch:
            shortcuts = scratch.save(
                _build_shortcut_edges(
                    _find_chain_members(links, sources, chain_scratch), chain_scratch
                )
            )
        links = scratch.save(links)
        with (
            sender(links, "member") as send_from_members,
            sender(links, "group") as send_from_groups,
            sender(shortcuts, "member") as send_from_chain_ends,
        ):
            frontiers = [
                scratch.save(sources.withColumn("n_steps", F.lit(0).cast("bigint")))
            ]
            while frontiers[-1].count():
                group_distances = (
                    send_from_members(frontiers[-1])
                    .groupBy("group")
                    .agg((F.min(distance) + 1).alias("n_steps"))
                )
                chain_distances = send_from_chain_ends(frontiers[-1]).select(
                    "inner", distance + F.col("length")
                )
                candidates = (
                    send_from_groups(group_distances)
                    .select("member", distance)
                    .union(chain_distances)
                )
                visited = scratch.union(frontiers).withColumnRenamed("n_steps", "known")
                shortest = candidates.unionByName(
                    visited, allowMissingColumns=True
                ).groupBy("member")
                shortest = shortest.agg(
                    F.min(distance).alias("n_steps"), F.min("known").alias("known")
                )
                improved = shortest.filter(
                    F.col("known").isNull() | (distance < F.col("known"))
                )
                frontiers.append(scratch.save(improved.drop("known")))
        return result.save(
            scratch.union(frontiers)
            .groupBy("member")
            .agg(F.min(distance).alias("n_steps"))
        )


def _find_chain_members(
    links: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the interior members of unbranched chains, with their two neighbours as ``one`` and ``other``.

    Members of a single group are dead ends and do not count as neighbours, unless they are in ``sources``.
    """
    traversable = scratch.save(
        semi_join(
            links,
            find_duplicate_keys(links, "member").select("member").union(sources),
            "member",
        )
    )
    groups = traversable.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("member").alias("low"),
        F.max("member").alias("high"),
    )
    # A group with more than two members is represented by a single null neighbour.
    neighbour = F.when(
        F.col("size") == 2, F.coalesce(F.nullif("low", "member"), "high")
    )
    neighbours = lookup_join(
        traversable, groups.filter(F.col("size") > 1), "group"
    ).select("member", neighbour.alias("neighbour"))
    has_two_neighbours = (F.count("*") == 2) & (F.count("neighbour") == 2)
    members = neighbours.distinct().groupBy("member")
    members = members.agg(
        has_two_neighbours.alias("has_two"),
        F.min("neighbour").alias("one"),
        F.max("neighbour").alias("other"),
    )
    return members.filter("has_two").join(sources, "member", "left_anti")


def _build_shortcut_edges(chain_members: DataFrame, scratch: Scratch) -> DataFrame:
    """Build edges from each chain endpoint (``member``) to every ``inner`` member, with the path ``length``.

    A walk starts at a member, heads away from the neighbour ``behind``, and reaches ``end`` via ``last``.
    Pointer jumping doubles each walk per iteration, so the iteration count is logarithmic in the longest chain.
    """
    directions = (
        F.struct(F.col(previous_col).alias("behind"), F.col(next_col).alias("end"))
        for previous_col, next_col in (("one", "other"), ("other", "one"))
    )
    walks = chain_members.select("member", F.inline(F.array(*directions)))
    walks = scratch.save(
        walks.withColumns({"last": F.col("member"), "length": F.lit(1).cast("bigint")})
    )
    n_open = None
    while True:
        continuations = walks.select(
            "behind", "member", F.struct("last", "end", "length")
        ).toDF("last", "end", "onward")
        doubled = walks.join(continuations, ["last", "end"], "left").select(
            "member",
            "behind",
            *(
                F.coalesce(f"onward.{name}", name).alias(name)
                for name in ("last", "end")
            ),
            (F.col("length") + F.coalesce("onward.length", F.lit(0))).alias("length"),
            F.col("onward").isNotNull().alias("is_open"),
        )
        previous_walks = walks
        walks = scratch.save(doubled)
        scratch.release(previous_walks)
        previous_n_open = n_open
        n_open = walks.filter("is_open").count()
        # If no walk finished in this iteration, the remaining ones are in cycles, which are unreachable.
        if n_open in (0, previous_n_open):
            return (
                walks.filter(~F.col("is_open"))
                .select("end", "member", "length")
                .toDF("member", "inner", "length")
            )
