"""Approximate nearest neighbour search by inner product, using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each task indexes one shard
and searches it for one block, and Spark merges the top results across shards. Because shard size is bounded,
neither memory nor recall depends on table size, and duplicate vectors are distributed like any other rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.columns import quoted_col
from filmlake.operators.joins import lookup_join
from filmlake.operators.ranking import top_per_group
from filmlake.storage.scratch import Scratch, materialize

_HASH_BITS = 32

CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


@dataclass(frozen=True)
class LSHForest:
    """An index of ``n_trees`` sorted hash arrays, from which a query reads at least ``n_entries`` entries per shard.

    The defaults reach a recall of 0.9 even on unstructured vectors. Clustered embeddings need far fewer
    entries, or allow far larger shards.
    """

    n_trees: int = 192
    n_entries: int = 3200
    seed: int = 0

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray, at_least: int
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the indices of the vectors that share the longest hash prefixes with it."""
        hyperplanes = np.random.default_rng(self.seed).standard_normal(
            (self.n_trees, vectors.shape[1] + 1, _HASH_BITS)
        )
        hashes = _compute_lsh_hashes(
            _augment_to_equal_norm(vectors), hyperplanes
        ).ravel()
        # Each hash is prefixed with its tree index, so one sorted array stores all trees contiguously.
        order = np.argsort(hashes)
        hashes = hashes[order]
        vector_indices = order // self.n_trees

        padded_queries = np.pad(
            queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        # A vector appears once per tree, so this many entries guarantee enough distinct candidates.
        min_entries = max(self.n_entries, at_least * self.n_trees)
        for starts, ends in zip(
            *_find_prefix_ranges(
                hashes, _compute_lsh_hashes(padded_queries, hyperplanes), min_entries
            )
        ):
            sizes = ends - starts
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[
                vector_indices[
                    np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
                ]
            ] = True
            yield np.flatnonzero(is_candidate)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    forest: LSHForest = LSHForest(),
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, the id and ``score``.

    Both inputs need an integer id and a vector column. The score is the double-precision inner product, with ties
    broken by the smaller id. A query never matches its own id and is compared only with vectors of the same dimension;
    if there are fewer than ``k``, all are returned. Rows are dropped if their id is null, or their vector is null, zero
    or has a null or non-finite component. Duplicate ids keep the greatest vector. Other columns are ignored.
    """

    def generate_lsh_candidates(
        shard: np.ndarray, block: np.ndarray
    ) -> Iterator[np.ndarray]:
        return forest.candidates(shard, block, at_least=k + 1)

    return _search_top_k(
        vectors,
        queries,
        k,
        generate_lsh_candidates,
        id_col,
        vector_col,
        shard_rows,
        block_rows,
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> float:
    """Return the recall@k of ``results`` against a brute-force search, or 1 if there are no true neighbours."""

    def generate_all_candidates(
        shard: np.ndarray, block: np.ndarray
    ) -> Iterator[np.ndarray]:
        return repeat(np.arange(len(shard)), len(block))

    ground_truth = _search_top_k(
        vectors,
        queries,
        k,
        generate_all_candidates,
        id_col,
        vector_col,
        shard_rows,
        block_rows,
    )
    n_missed = ground_truth.join(results, ["query_id", id_col], "left_anti").count()
    return 1 - n_missed / max(ground_truth.count(), 1)


def _search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    generate_candidates: CandidateGenerator,
    id_col: str,
    vector_col: str,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        (ids, shard_matrix), (query_ids, query_matrix) = _as_matrix(shard), _as_matrix(
            block
        )
        matches = []
        for query_id, query, candidates in zip(
            query_ids, query_matrix, generate_candidates(shard_matrix, query_matrix)
        ):
            candidates = candidates[ids[candidates] != query_id]
            scores = np.einsum("ij,j->i", shard_matrix[candidates], query)
            # Candidates are sorted by id, so a stable sort breaks ties by id.
            shortlist = np.flatnonzero(
                ~(
                    scores
                    < (np.partition(scores, -k)[-k] if len(candidates) > k else -np.inf)
                )
            )
            top_k = shortlist[np.argsort(-scores[shortlist], kind="stable")[:k]]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)],
            ["query_id", "id", "score"],
        )

    with Scratch(vectors.sparkSession, "neighbours") as scratch:
        vector_rows = scratch.save(
            _prepare_vectors(vectors, id_col, vector_col).withColumn(
                "band", _norm_band(F.col("vector"))
            )
        )
        query_rows = scratch.save(_prepare_vectors(queries, id_col, vector_col))
        shard_counts = scratch.save(
            vector_rows.groupBy("dimension", "band").agg(
                _partition_count(shard_rows).alias("n_shards")
            )
        )
        block_counts = scratch.save(
            query_rows.groupBy("dimension").agg(
                _partition_count(block_rows).alias("n_blocks")
            )
        )
        grid = shard_counts.join(block_counts, "dimension")

        cell_keys = ["dimension", "band", "shard", "block"]
        vector_rows = _replicate_across_grid(
            lookup_join(vector_rows, grid, ["dimension", "band"]),
            own="shard",
            every="block",
        ).groupBy(*cell_keys)
        query_rows = _replicate_across_grid(
            lookup_join(query_rows, grid, "dimension"), own="block", every="shard"
        ).groupBy(*cell_keys)
        cell_matches = vector_rows.cogroup(query_rows).applyInArrow(
            search_cell, "query_id bigint, id bigint, score double"
        )
        ranked = top_per_group(cell_matches, "query_id", [F.desc("score"), "id"], k)
        result = ranked.select(
            "query_id",
            F.col("place").cast("int").alias("rank"),
            F.col("id").alias(id_col),
            "score",
        )
        return materialize(result, "neighbours")


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        quoted_col(id_col).cast("bigint").alias("id"),
        quoted_col(vector_col).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_rows = df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return (
        valid_rows.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )


def _norm_band(vector: Column) -> Column:
    """Bucket vectors by norm (Yan et al., 2018), so that within a shard the angle determines the inner product."""
    return F.rint(
        F.log2(F.aggregate(vector, F.lit(0.0), lambda norm, x: F.hypot(norm, x))) * 2
    ).try_cast("int")


def _partition_count(rows_per_partition: int) -> Column:
    return F.ceil(F.count("*") / rows_per_partition)


def _replicate_across_grid(df: DataFrame, *, own: str, every: str) -> DataFrame:
    """Hash-partition rows along the ``own`` axis of the shard-by-block grid and replicate them along ``every``."""
    return df.select(
        # Both sides of the cogroup take columns from the grid, so Spark needs new aliases to disambiguate them.
        *(F.col(name).alias(name) for name in ("dimension", "band", "id", "vector")),
        F.pmod(F.xxhash64("id"), F.col(f"n_{own}s")).alias(own),
        F.explode(F.sequence(F.lit(0), F.col(f"n_{every}s") - 1)).alias(every),
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.select(["id", "vector"]).sort_by("id")
    components = (
        table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return table["id"].to_numpy(), components.reshape(len(table), -1)


def _augment_to_equal_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a component that equalizes the norms, so that the smallest angle gives the largest inner product."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1)
    return np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])


def _compute_lsh_hashes(vectors: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Return a hash per vector and tree: the tree index followed by one sign bit per hyperplane."""
    vectors = vectors.astype(np.float32)
    signatures = [
        np.packbits(vectors @ tree_planes.astype(np.float32) > 0).view(">u4")
        for tree_planes in hyperplanes
    ]
    return np.column_stack(signatures) + (np.arange(len(hyperplanes)) << _HASH_BITS)


def _find_prefix_ranges(
    hashes: np.ndarray, query_hashes: np.ndarray, n_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each query and tree, the range of sorted hashes that share a prefix with the query's hash.

    Each tree is descended to its longest prefix match. Starting from the deepest match, all trees of a query
    ascend in lockstep, one bit at a time, until their ranges hold ``n_entries`` or the roots are reached.
    """
    # Look up the query hashes in sorted order for CPU cache locality.
    shape = query_hashes.shape
    order = np.argsort(query_hashes, axis=None)
    query_hashes = query_hashes.ravel()[order]
    query_indices = order // shape[1]
    starts = np.searchsorted(hashes, query_hashes)
    ends = starts.copy()
    min_xor = np.minimum(
        hashes.take(starts - 1, mode="clip") ^ query_hashes,
        hashes.take(starts, mode="clip") ^ query_hashes,
    )
    n_unmatched_bits = np.frexp(min_xor)[1].astype(np.int8)

    n_collected = np.zeros(shape[0])
    for shift in range(_HASH_BITS + 1):
        active = np.flatnonzero(
            (n_unmatched_bits <= shift) & (n_collected < n_entries)[query_indices]
        )
        prefixes = query_hashes[active] >> shift
        low, high = (
            np.searchsorted(hashes, bound << shift)
            for bound in (prefixes, prefixes + 1)
        )
        starts[active], ends[active] = low, high
        n_collected = np.maximum(
            n_collected, np.bincount(query_indices[active], high - low, shape[0])
        )

    ranges = np.empty((2, len(query_hashes)), np.int64)
    ranges[:, order] = starts, ends
    return tuple(ranges.reshape(2, *shape))
