"""Connected components."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join, materialize_with_stats
from filmlake.storage.scratch import Scratch, materialize

# Tasks process edges in blocks of about this size, which bounds memory regardless of id type and batch size.
_BYTES_PER_BLOCK = 16 * 1024**2


def connected_components(links: DataFrame) -> DataFrame:
    """Return each member with a ``label`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into the nearby node that ranks first in a new pseudo-random order. Even a chain shrinks by a constant
    fraction each time, so the iteration count is logarithmic and each iteration is smaller than the last.
    """
    with Scratch(links.sparkSession, "contraction") as scratch:
        links = scratch.save(links)
        anchors = links.groupBy("group").agg(F.min("member").alias("anchor"))
        edges = scratch.save(
            _canonicalize_edges(
                lookup_join(links, anchors, "group"), "member", "anchor"
            )
        )
        contractions = []
        while not edges.isEmpty():
            representatives = scratch.save(
                _find_representatives(edges, seed=len(contractions))
            )
            relabelled = lookup_join(edges, representatives.toDF("low", "one"), "low")
            relabelled = lookup_join(
                relabelled,
                representatives.toDF("high", "other"),
                "high",
                keys_like=edges,
            )
            previous_edges, edges = edges, scratch.save(
                _canonicalize_edges(relabelled, "one", "other")
            )
            scratch.release(previous_edges)
            contractions.append(representatives)

        members = (
            links.select(F.col("member").alias("node"))
            .distinct()
            .withColumn("leader", F.col("node"))
        )
        *earlier_mappings, roots = [members, *contractions]
        for representatives in reversed(earlier_mappings):
            resolved = lookup_join(
                representatives,
                materialize_with_stats(roots, scratch).toDF("leader", "root"),
                "leader",
                "left",
            )
            roots = resolved.select(
                "node", F.coalesce("root", "leader").alias("leader")
            )
        return materialize(roots.toDF("member", "label"), "components")


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = edges.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )
    return ordered.where(F.col("low") != F.col("high")).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``, the lowest-hash node reachable from it within any single block of edges."""

    def iter_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.memory_usage(deep=True).sum()
            if n_bytes >= _BYTES_PER_BLOCK:
                block = pd.concat(buffer, ignore_index=True)
                buffer = []
                n_bytes = 0
                yield block
        if buffer:
            yield pd.concat(buffer, ignore_index=True)

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for block in iter_blocks(batches):
            endpoints = pd.concat([block["low"], block["high"]], ignore_index=True)
            # Nodes are indexed in hash order, so the smallest index is the representative.
            nodes = pd.Index(
                endpoints.iloc[
                    np.argsort(np.append(block["low_order"], block["high_order"]))
                ].unique()
            )
            low, high = np.split(nodes.get_indexer(endpoints), 2)
            parent = np.arange(len(nodes))
            while (parent[low] != parent[high]).any():
                # Union-find: attach the larger root of each edge to the smaller one, then compress paths.
                np.minimum.at(
                    parent,
                    np.maximum(parent[low], parent[high]),
                    np.minimum(parent[low], parent[high]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pd.DataFrame({"node": nodes, "leader": nodes[parent]})

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    hashed_edges = edges.withColumns(
        {"low_order": hash_node("low"), "high_order": hash_node("high")}
    )
    candidates = hashed_edges.mapInPandas(
        find_local_components, edges.toDF("node", "leader").schema
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )
