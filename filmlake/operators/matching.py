"""String matching within edit distance one, with exact results and no pairwise comparisons.

An edit inserts, deletes or substitutes one code point. Each string is indexed under itself and
under each single-character deletion variant, together with the deleted position. A probe that
hits an index key is a true match and needs no verification. Each key therefore stores only its
best entry, and a probe returns at most one row no matter how many strings are similar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import materialize_with_stats, shuffle_lookup_join
from filmlake.operators.skew import with_scaled_shuffle_partitions
from filmlake.storage.scratch import Scratch

_NO_GAP = 0
_DIGEST_LENGTH = 64
# Two segments are not selective enough: at scale, nearly every name shares a first or last name with some probe.
_N_PIECES = 4


def to_bounded_key(text: Column) -> Column:
    """Return a bounded-length key for a string: the string itself if short, otherwise its SHA-256."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))


def best_within_one_edit(
    probes: DataFrame,
    entries: DataFrame,
    text: str,
    value_col: str,
    *,
    within: Sequence[str] = ()
) -> DataFrame:
    """For each probe, return the minimum ``value_col`` among entries whose ``text`` is within edit distance one.

    Entries must also match the probe exactly on the ``within`` columns. The result includes the
    probe's other columns, which must uniquely identify it, and omits unmatched probes. Empty
    strings never match.
    """
    id_cols = [name for name in probes.columns if name != text]
    probes, candidates = _generate_match_candidates(
        probes, entries.select(text, *within), text, within
    )
    min_values = entries.groupBy(text, *within).agg(F.min(value_col).alias(value_col))
    entries = candidates.join(min_values.hint("merge"), [text, *within])
    key = ["variant", "gap", *within]
    position = F.col("position")

    deleted_pos = F.when(position <= F.length(text), position).otherwise(_NO_GAP)
    index = (
        _deletions(entries, text)
        .withColumn("gap", deleted_pos)
        .groupBy(*key)
        .agg(F.min(value_col).alias(value_col))
    )

    substitution = F.struct("variant", position.alias("gap"))
    deletion = F.struct("variant", F.lit(_NO_GAP).alias("gap"))
    insertion = F.struct(F.col("unchanged").alias("variant"), position.alias("gap"))
    probe_keys = _deletions(
        probes.withColumn("unchanged", to_bounded_key(F.col(text))), text
    ).select(*id_cols, F.inline(F.array(substitution, deletion, insertion)))
    # Force a sort-merge join: Spark's size estimates ignore the keys generated per string and would over-broadcast.
    return (
        probe_keys.join(index.hint("merge"), key)
        .groupBy(*id_cols)
        .agg(F.min(value_col).alias(value_col))
    )


def _generate_match_candidates(
    probes: DataFrame, entries: DataFrame, text: str, within: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and distinct entries that could match, given that one edit changes only one segment.

    Each appears once per segment that may contain the edit, bounded by ``piece_start`` and ``piece_end``.
    """

    def explode_segments(rows: DataFrame, *length_deltas: int) -> DataFrame:
        segments = []
        for delta in length_deltas:
            length = F.length(text) + delta
            for i in range(_N_PIECES):
                start, end = (
                    (length * (boundary / _N_PIECES)).cast("int")
                    for boundary in (i, i + 1)
                )
                blocking_key = F.xxhash64(
                    F.lit(i),
                    length,
                    F.left(text, start),
                    F.right(text, length - end),
                    *within
                )
                segments.append(
                    F.struct(
                        start.alias("piece_start"),
                        end.alias("piece_end"),
                        blocking_key.alias("rest"),
                    )
                )
        return rows.filter(F.col(text) != "").select("*", F.inline(F.array(*segments)))

    def filter_by_blocking_key(rows: DataFrame, other: DataFrame) -> DataFrame:
        # Each string explodes into several segments, so input size does not bound the broadcast size.
        return shuffle_lookup_join(
            rows, other.select("rest").distinct(), "rest", "left_semi"
        )

    probes = explode_segments(probes, -1, 0, 1)
    candidates = with_scaled_shuffle_partitions(
        filter_by_blocking_key(explode_segments(entries, 0), probes).distinct(),
        growth=_N_PIECES,
    )
    candidates = materialize_with_stats(
        candidates, Scratch(entries.sparkSession, "close_texts")
    )
    return filter_by_blocking_key(probes, candidates).drop("rest"), candidates.drop(
        "rest"
    )


def _deletions(rows: DataFrame, text: str) -> DataFrame:
    """Generate a deletion ``variant`` per ``position`` in or just past the segment, plus one past the string's end."""
    edit_range = F.sequence(F.col("piece_start") + 1, F.col("piece_end") + 1)
    positions = rows.withColumn(
        "position", F.explode(F.array_union(edit_range, F.array(F.length(text) + 1)))
    )
    return positions.withColumn(
        "variant", to_bounded_key(F.overlay(text, F.lit(""), "position", 1))
    )
