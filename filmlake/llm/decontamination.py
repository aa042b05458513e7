"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles. A document that contains the window contains all of
them, so with shingles ordered by ascending corpus frequency, the prefix filter needs only the rarest one. That
shingle is the join key. Its offset in the window gives the candidate position in the document, where the words
are then checked for an exact match.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.columns import (
    document_key,
    quoted_col,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from filmlake.operators.joins import lookup_join
from filmlake.storage.scratch import Scratch, materialize

# List separators individually: Java regexes use a lookup table for single characters but test ranges sequentially.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_SHINGLE_WORDS = 3
# Per-window size in a broadcast table, excluding the text.
_WINDOW_OVERHEAD_BYTES = 200


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has columns ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z
    lower-cased. ``n_hit`` counts the words covered by any window match, and a document is contaminated if it has a
    match and ``n_hit`` is at least ``min_hit_percent`` percent of its words. Null texts have no words. Duplicate item
    ids are listed once, and an item with a null id counts towards ``n_hit`` but is not listed. Duplicate rows each
    get a result.

    The benchmark's size is estimated and it is broadcast in blocks of about ``block_bytes``. Each block costs two
    scans of the documents, whose words are never shuffled.
    """
    overlaps = _compute_overlaps(
        docs, benchmark, id_col, text_col, window_words, block_bytes
    ).drop("n_words")
    n_words = F.regexp_count(text_or_empty(text_col), F.lit(_WORD_PATTERN)).cast(
        "bigint"
    )
    joined = lookup_join(
        pack_rows(docs, key=document_key(id_col, text_col), n_words=n_words),
        overlaps,
        "key",
        "left",
    )
    return unpack_rows(
        joined.fillna({"n_hit": 0}),
        n_words=F.col("n_words"),
        n_hit=F.col("n_hit"),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=_is_contaminated(min_hit_percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags as contaminated, leaving the rest unchanged."""
    overlaps = _compute_overlaps(
        docs, benchmark, id_col, text_col, window_words, block_bytes
    )
    contaminated_keys = materialize(
        overlaps.filter(_is_contaminated(min_hit_percent)).select("key"), "contaminated"
    )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, key=document_key(id_col, text_col)),
            contaminated_keys,
            "key",
            "left_anti",
        )
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit`` and ``item_ids`` for documents that match at least one window."""
    corpus = docs.select(
        document_key(id_col, text_col).alias("key"), _tokenize(text_col).alias("words")
    )
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        item_windows = scratch.save(_build_benchmark_windows(benchmark, window_words))
        windows = (
            item_windows.select("window")
            .distinct()
            .withColumn("words", F.split("window", " "))
        )
        windows = windows.withColumn(
            "width", F.least(F.size("words"), F.lit(_SHINGLE_WORDS))
        )
        n_bytes, widths = windows.agg(
            F.sum(F.octet_length("window") + _WINDOW_OVERHEAD_BYTES),
            F.collect_set("width"),
        ).first()
        n_blocks = 1 + (n_bytes or 0) // block_bytes

        shingles = _explode_shingles(
            corpus.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        )
        blocks = (
            windows.filter(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == i)
            for i in range(n_blocks)
        )
        matches = scratch.union(
            [
                scratch.save(_find_window_matches(shingles, block, scratch))
                for block in blocks
            ]
        )

        items = lookup_join(
            matches.select("key", "window").distinct(),
            item_windows,
            "window",
            keys_like=matches,
        )
        items = items.groupBy("key").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids")
        )
        return materialize(_count_matched_words(matches).join(items, "key"), "overlaps")


def _tokenize(text_col: str) -> Column:
    lowercased = F.translate(text_or_empty(text_col), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and ``window``, with each window as a space-separated string."""
    items = benchmark.select(
        quoted_col("item_id"), _tokenize("text").alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    # Slice after exploding: inside an array function, every slice would copy all of the item's words.
    window = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``width``-word shingle, with its start index ``place`` and hash ``shingle``."""
    max_start = F.size("words") - F.col("width")
    exploded = texts.withColumn(
        "place", F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))
    )
    words = (
        F.when(F.col("width") > i, F.get("words", F.col("place") + i))
        for i in range(_SHINGLE_WORDS)
    )
    return exploded.withColumn("shingle", F.xxhash64(*words))


def _select_rarest_shingles(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``, dropping windows with a shingle absent from the corpus."""
    window_shingles = _explode_shingles(windows)
    counts = (
        shingles.join(
            F.broadcast(window_shingles.select("shingle").distinct()), "shingle"
        )
        .groupBy("shingle")
        .count()
    )
    with_counts = lookup_join(window_shingles, counts, "shingle", "left").fillna(
        {"count": 0}
    )
    rarest = F.min(F.struct("count", "shingle", F.col("place").alias("offset"))).alias(
        "rarest"
    )
    prefixes = with_counts.groupBy("window", F.size("words").alias("length")).agg(
        rarest
    )
    return prefixes.filter(F.col("rarest.count") > 0).select(
        "window", "length", "rarest.shingle", "rarest.offset"
    )


def _find_window_matches(
    shingles: DataFrame, windows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the exact matches for a block of windows, as word spans from ``start`` to ``end`` (exclusive)."""
    candidates = shingles.join(
        F.broadcast(scratch.save(_select_rarest_shingles(shingles, windows))), "shingle"
    )
    start = F.col("place") - F.col("offset")
    end = start + F.col("length")
    in_bounds = (start >= 0) & (end <= F.size("words"))
    is_match = F.when(
        in_bounds,
        F.array_join(F.slice("words", start + 1, F.col("length")), " ")
        == F.col("window"),
    )
    return candidates.filter(is_match).select(
        "key",
        F.size("words").cast("bigint").alias("n_words"),
        start.alias("start"),
        end.alias("end"),
        "window",
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words in each document that are covered by at least one match."""
    spans = matches.groupBy("key", "n_words", "start").agg(F.max("end").alias("end"))
    preceding_spans = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_spans)), F.lit(0)
    )
    return (
        spans.withColumn("n_new", n_new)
        .groupBy("key", "n_words")
        .agg(F.sum("n_new").alias("n_hit"))
    )
