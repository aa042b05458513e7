"""Mix the sources of a corpus to target weights using capped water-filling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.columns import quoted_col, pack_rows, unpack_rows, word_count
from filmlake.operators.joins import lookup_join
from filmlake.storage.scratch import Scratch, materialize

# Each source's word counts are aggregated into 2 ** 12 hash ranges, so only the range with the cutoff is sorted.
_RANGE_BITS = 12


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources in code-point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    total_epochs: float,
    max_epochs: float,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``n_copies``.

    A budget of ``total_epochs`` times the corpus size is split across sources by ``weight``, an expression over
    ``source`` and ``source_size`` in which null and negative values count as 0. Each source is capped at ``max_epochs``
    times its size, and the excess is redistributed by weight. Every document gets one copy per full epoch of its
    source. For the remaining fractional epoch, whole documents are sampled in a seeded order until the target is
    met to within half a document.

    Null is treated as a regular source, and a null text has size 0. A source with no words gets no copies. Rows with
    the same id, text and source all count and are sampled together. The result does not depend on partitioning.
    """
    hashed_docs = pack_rows(
        docs,
        group=F.struct(quoted_col(source_col).alias("source")),
        draw=F.xxhash64(F.lit(seed), quoted_col(id_col), quoted_col(text_col)),
        size=word_count(quoted_col(text_col)),
    )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        hashes = scratch.save(hashed_docs.drop("row")).withColumn(
            "range", F.shiftright("draw", 64 - _RANGE_BITS)
        )
        ranges = scratch.save(
            hashes.groupBy("group", "range").agg(F.sum("size").alias("size"))
        )
        sources = (
            ranges.groupBy("group")
            .agg(F.sum("size").alias("source_size"))
            .select("*", "group.source")
        )
        sources = scratch.save(
            sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        )

        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        quotas = _allocate_source_targets(sources, total_epochs, max_epochs).withColumn(
            "n_whole", full_epochs
        )
        remainders = quotas.select(
            "group",
            (F.col("target") - F.col("n_whole") * F.col("source_size")).alias("wanted"),
        )
        quotas = materialize(
            quotas.join(
                _find_sampling_cutoffs(hashes, ranges, remainders, scratch),
                "group",
                "left",
            ),
            "quotas",
        )
        plan = lookup_join(hashed_docs, quotas, "group", keys_like=hashes)

    is_sampled = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    return unpack_rows(
        plan,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        n_copies=F.col("n_whole") + is_sampled.cast("bigint"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``n_copies`` times, replacing the plan columns with ``epoch``."""
    epochs = F.when(F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies"))
    return plan.withColumn("epoch", F.explode(epochs)).drop(
        "size", "source_size", "target", "n_copies"
    )


def _allocate_source_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` by raising the water level (words per unit weight) until no more sources are capped."""
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * float(total_epochs) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "group",
                "source_size",
                F.least(cap, F.col("weight") * level).alias("target"),
            )
        level = next_level


def _find_sampling_cutoffs(
    hashes: DataFrame, ranges: DataFrame, remainders: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find each source's hash cutoff ``last_draw``, where the cumulative word count is closest to ``wanted``."""

    def cumulative_size_before(order_col: str) -> Column:
        window = (
            Window.partitionBy("group")
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    ranges = ranges.join(remainders, "group").withColumn(
        "wanted", F.col("wanted") - cumulative_size_before("range")
    )
    cutoff_ranges = scratch.save(
        ranges.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size"))).drop(
            "size"
        )
    )
    candidates = lookup_join(hashes, cutoff_ranges, ["group", "range"])
    candidates = candidates.groupBy("group", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    candidates = candidates.withColumn(
        "fits", cumulative_size_before("draw") + F.col("size") / 2 <= F.col("wanted")
    )
    cutoff = F.coalesce(
        F.max(F.when(F.col("fits"), F.col("draw"))),
        F.try_subtract(F.min("draw"), F.lit(1)),
    )
    return candidates.groupBy("group").agg(cutoff.alias("last_draw"))
