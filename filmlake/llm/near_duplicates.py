"""Detect near-duplicate documents with SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from filmlake.llm.columns import document_key, pack_rows, text_or_empty, unpack_rows
from filmlake.operators.graph.components import connected_components
from filmlake.operators.joins import lookup_join
from filmlake.operators.lists import union_all
from filmlake.storage.scratch import Scratch, materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Return each row's id, its 64-bit ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Documents are linked if their fingerprints are within Hamming distance ``radius``. Each group is a
    connected component, identified by its smallest id. Texts that are null or have no words have fingerprint 0
    and are linked like any other. Duplicate rows each get a result. ``component_id`` is null only if
    every id in the group is null.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.save(
            _compute_fingerprints(docs, id_col, text_col, shingle_words)
        )
        with_canonical = lookup_join(
            fingerprints,
            _select_canonical_documents(fingerprints, radius, scratch),
            "fingerprint",
            "left",
        )
        canonical_id = F.coalesce("first", "key")["id"]
        groups = with_canonical.select(
            F.col("key.id").alias(id_col),
            "fingerprint",
            canonical_id.alias("component_id"),
        )
        return materialize(groups, "near_duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each group from :func:`find_near_duplicate_groups`.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.save(
            _compute_fingerprints(docs, id_col, text_col, shingle_words)
        )
        with_canonical = lookup_join(
            fingerprints,
            _select_canonical_documents(fingerprints, radius, scratch),
            "fingerprint",
        )
        key_counts = with_canonical.groupBy(
            "key", (F.col("key") == F.col("first")).alias("is_first")
        ).count()
        duplicates = scratch.save(
            key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
        )
        duplicate_keys = materialize(duplicates.select("key"), "near_duplicates")
        repeated_canonical_keys = materialize(
            duplicates.filter("is_first").select("key"), "near_duplicates"
        )

        keyed = pack_rows(docs, key=document_key(id_col, text_col))
        unique = lookup_join(
            keyed, duplicate_keys, "key", "left_anti", keys_like=fingerprints
        )
        deduplicated = lookup_join(
            keyed, repeated_canonical_keys, "key", "left_semi", keys_like=fingerprints
        ).dropDuplicates(["key"])
        return unpack_rows(unique.unionByName(deduplicated))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def hash_text(utf8: bytes) -> int:
        words = utf8.lower().split()
        width = min(shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
            shingles = zip(
                *(
                    words[start + i : start + i + _SHINGLE_BATCH_SIZE]
                    for i in range(width)
                )
            )
            hashes = b"".join(
                map(xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
            )
            bit_counts += (
                np.unpackbits(np.frombuffer(hashes, np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(value.as_py()) for value in texts], pa.int64())

    return F.arrow_udf(hash_batch, "bigint")(text.cast("binary"))


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that extend ``base_mask``, such that any ``radius`` bits outside it are all unset in at least one mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``. The mask for a vector contains the
    bits whose assigned vector has an odd inner product with it. Some vector is orthogonal to any ``radius`` others.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    # Masks are signed, like the fingerprints that they apply to.
    bits = [1 << position for position in range(_FINGERPRINT_BITS - 1)] + [
        -(1 << (_FINGERPRINT_BITS - 1))
    ]
    free_bits = [bit for bit in bits if not base_mask & bit]
    return [
        base_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, *, max_bucket: int = 512
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return those with a neighbour within ``radius`` and their component ``label``.

    Fingerprints that are equal under a mask share a bucket. A bucket larger than ``max_bucket`` is split again with
    covering masks over its free bits before any comparison, which more than halves the free bits each time. This
    bounds the bucket size without losing any edges.
    """
    if max_bucket < 2**radius:
        raise ValueError(
            f"at radius {radius}, buckets cannot be made smaller than {2**radius}"
        )
    bucket_cols = ["mask", "masked"]
    with Scratch(fingerprints.sparkSession, "covering") as scratch:
        bucketed = _assign_buckets(
            fingerprints, F.lit(build_covering_masks(radius)).cast("array<bigint>")
        )
        bounded_buckets = []
        while True:
            oversized = scratch.save(
                bucketed.groupBy(*bucket_cols)
                .count()
                .filter(F.col("count") > max_bucket)
                .select(*bucket_cols)
            )
            bounded_buckets.append(
                lookup_join(bucketed, oversized, bucket_cols, "left_anti")
            )
            # Safe to collect: the maximum number of masks depends only on the radius.
            masks = [row.mask for row in oversized.select("mask").distinct().collect()]
            if not masks:
                break
            refined_masks = pa.table(
                {
                    "mask": masks,
                    "masks": [build_covering_masks(radius, mask) for mask in masks],
                }
            )
            pending = scratch.save(
                lookup_join(bucketed, oversized, bucket_cols, "left_semi")
            )
            pending = pending.join(
                F.broadcast(pending.sparkSession.createDataFrame(refined_masks)), "mask"
            )
            # Different masks can refine to the same mask, so deduplicate to count each fingerprint once per bucket.
            bucketed = scratch.save(_assign_buckets(pending, F.col("masks")).distinct())

        members = (
            union_all(bounded_buckets)
            .groupBy(*bucket_cols)
            .agg(F.collect_list("fingerprint").alias("all"))
        )
        edges = (
            members.filter(F.size("all") > 1)
            .select(F.inline(_star_edges(F.col("all"), radius)))
            .distinct()
        )
        return connected_components(edges).toDF("fingerprint", "label")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _compute_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    fingerprint = simhash(text_or_empty(text_col), shingle_words)
    return docs.select(
        document_key(id_col, text_col).alias("key"), fingerprint.alias("fingerprint")
    )


def _select_canonical_documents(
    fingerprints: DataFrame, radius: int, scratch: Scratch
) -> DataFrame:
    """Map each fingerprint to the smallest document key in its group, as ``first``, omitting single-row groups."""
    distinct = scratch.save(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n")
        )
    )
    labelled = distinct.join(
        cluster_fingerprints(distinct, radius), "fingerprint", "left"
    )
    duplicates = labelled.filter(F.col("label").isNotNull() | (F.col("n") > 1))
    duplicates = scratch.save(
        duplicates.select(
            "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    canonical_keys = duplicates.groupBy("label").agg(F.min("first").alias("first"))
    return lookup_join(duplicates.drop("first"), canonical_keys, "label").drop("label")


def _star_edges(bucket: Column, radius: int) -> Column:
    """Connect each non-isolated fingerprint in a bucket to the smallest in its component, keeping the edge count linear."""

    def build_bucket_edges(members: np.ndarray) -> list[tuple[int, int]]:
        members = np.sort(members)
        adjacency = (
            np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
        )
        labels = np.arange(len(members))
        while (
            (min_labels := np.where(adjacency, labels, len(members)).min(axis=1))
            != labels
        ).any():
            labels = min_labels[min_labels]
        has_neighbour = adjacency.sum(axis=1) > 1
        return list(
            zip(
                members[has_neighbour].tolist(), members[labels[has_neighbour]].tolist()
            )
        )

    def build_batch_edges(buckets: pa.Array) -> pa.Array:
        edge_type = pa.struct([("member", pa.int64()), ("group", pa.int64())])
        return pa.array(
            [build_bucket_edges(members.values.to_numpy()) for members in buckets],
            pa.list_(edge_type),
        )

    return F.arrow_udf(
        build_batch_edges, "array<struct<member: bigint, group: bigint>>"
    )(bucket)
