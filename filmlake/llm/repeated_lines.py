"""Corpus-wide deduplication of runs of lines, using content-defined chunking."""

from array import array
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmlake.llm.columns import bind, document_key, quoted_col, pack_rows, unpack_rows
from filmlake.operators.joins import shuffle_lookup_join
from filmlake.storage.scratch import Scratch, materialize

_HASH_SEED = 42

# A half-open range of 0-based line indices: [first, end).
Run = tuple[int, int]


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for grouping lines into chunks for deduplication.

    A rolling hash covers the hashes of ``window`` lines, and a chunk boundary is placed where it is a strict minimum
    within ``horizon`` lines on either side. Boundaries thus depend only on nearby lines, so a passage is split the
    same way wherever it occurs. Chunks have more than ``horizon`` lines, and ``2 * horizon + 1`` on average. Those
    with fewer than ``min_chars`` characters or fewer than two non-blank lines repeat by chance and are skipped.

    Lines at the edges of a passage share their chunks with the surrounding text, so they are matched by bridges:
    the shortest runs of more than ``passage_words`` words that begin or end with a non-blank line. These sliding
    windows depend only on their own lines, and fully cover any passage of that length.
    """

    window: int = 2
    horizon: int = 1
    min_chars: int = 32
    passage_words: int = 50

    def chunks(self, text: Column) -> Column:
        """Return a non-null text's chunks and bridges as ``first`` and ``end`` line, ``is_bridge`` and ``hash``."""

        def chunk_text(doc_text: str) -> list[tuple[int, int, bool, int]]:
            lines = doc_text.split("\n")
            line_hashes = array(
                "Q", [xxh64_intdigest(line.encode(), _HASH_SEED) for line in lines]
            )
            chunks = {
                run
                for run in pairwise(self._cuts(line_hashes))
                if self._is_telling(lines[slice(*run)])
            }
            runs = sorted(chunks | self._bridges(lines))
            return [
                (*run, run not in chunks, _run_hash(line_hashes[slice(*run)]))
                for run in runs
            ]

        def chunk_text_batch(texts: pa.Array) -> pa.Array:
            fields = {
                "first": pa.int32(),
                "end": pa.int32(),
                "is_bridge": pa.bool_(),
                "hash": pa.int64(),
            }
            return pa.array(
                [chunk_text(doc_text.as_py()) for doc_text in texts],
                pa.list_(pa.struct(fields)),
            )

        return F.arrow_udf(
            chunk_text_batch,
            "array<struct<first: int, end: int, is_bridge: boolean, hash: bigint>>",
        )(text)

    def _cuts(self, line_hashes: array) -> list[int]:
        """Return each chunk's start index, followed by the line count. Uses a cyclic polynomial rolling hash."""
        rolling_hashes = list(line_hashes)
        for lag in range(1, self.window):
            rolling_hashes[lag:] = [
                acc ^ _rotate_left(lagged, lag)
                for acc, lagged in zip(rolling_hashes[lag:], line_hashes)
            ]
        radius = self.horizon
        candidates = range(radius + 1, len(rolling_hashes) - radius)
        local_minima = (
            i
            for i in candidates
            if rolling_hashes[i]
            < min(
                rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1]
            )
        )
        return [0, *local_minima, len(rolling_hashes)]

    def _is_telling(self, lines: list[str]) -> bool:
        return (
            sum(bool(line.strip()) for line in lines) > 1
            and len("\n".join(lines)) >= self.min_chars
        )

    def _bridges(self, lines: list[str]) -> set[Run]:
        word_offsets = [0, *accumulate(len(line.split()) for line in lines)]
        non_blank = [
            i for i in range(len(lines)) if word_offsets[i] < word_offsets[i + 1]
        ]
        forward = (
            (i, bisect_right(word_offsets, word_offsets[i] + self.passage_words))
            for i in non_blank
        )
        backward = (
            (
                bisect_left(word_offsets, word_offsets[i + 1] - self.passage_words) - 1,
                i + 1,
            )
            for i in non_blank
        )
        return {
            (start, end)
            for start, end in (*forward, *backward)
            if start >= 0 and end <= len(lines)
        }


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from each row's text and add ``n_removed_lines``.

    The first occurrence of a chunk is kept, ordered by id (nulls last) and then by line; duplicates within a text
    are removed too. A repeated run of whole lines with more than ``chunking.passage_words`` words is removed entirely,
    regardless of chunk boundaries. Hash matches are verified byte for byte. Lines are split on line feeds. A text
    with all lines removed becomes empty, and a null text stays null. Rows with the same id and text are treated as
    one document and get the same result.

    The number of duplicates grows with the corpus, so nothing is broadcast. Texts are shuffled twice: to join
    them with their candidate chunks, and then with the lines to remove.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("key"), quoted_col(text_col).alias("text")).filter(
        F.col("text").isNotNull()
    )
    with Scratch(docs.sparkSession, "line_chunks") as scratch:
        run_hashes = scratch.save(
            texts.select("key", F.inline(chunking.chunks(F.col("text"))))
        )
        candidate_docs = shuffle_lookup_join(
            texts,
            scratch.save(_find_duplicate_candidates(run_hashes, scratch)),
            "key",
            keys_like=run_hashes,
        )
        removals = materialize(
            _find_repeated_lines(scratch.save(_extract_run_content(candidate_docs))),
            "repeated_lines",
        )
        docs_with_removals = shuffle_lookup_join(
            pack_rows(docs, key=key), removals, "key", "left", keys_like=run_hashes
        )

    text = F.col("row")[text_col]
    removed_indices = F.col("removed")
    deduplicated_text = bind(
        F.split(text, "\n"), lambda lines: _remove_lines(lines, removed_indices)
    )
    return unpack_rows(
        docs_with_removals,
        **{
            text_col: F.when(removed_indices.isNull(), text).otherwise(
                deduplicated_text
            )
        },
        n_removed_lines=F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
            "bigint"
        ),
    )


def _find_duplicate_candidates(run_hashes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each document's ``runs`` to compare byte for byte: first and later occurrences of repeated hashes."""
    location = F.struct("key", F.struct("first", "end").alias("run"))
    hash_counts = run_hashes.groupBy("hash").agg(
        F.min(location).alias("origin"), F.count("*").alias("count")
    )
    first_occurrences = scratch.save(
        hash_counts.filter(F.col("count") > 1).drop("count")
    )
    repeats = shuffle_lookup_join(run_hashes, first_occurrences, "hash").filter(
        location != F.col("origin")
    )
    repeats = repeats.groupBy("key").agg(
        F.collect_set(F.struct("first", "end", "is_bridge", "origin")).alias("runs")
    )
    runs = F.col("runs")
    required_runs = repeats.withColumn("needed", _required_run_indices(runs)).select(
        "key", F.inline(F.transform("needed", lambda i: runs[i]))
    )
    return (
        required_runs.select(F.inline(F.array(location, "origin")))
        .groupBy("key")
        .agg(F.collect_set("run").alias("runs"))
    )


def _required_run_indices(runs: Column) -> Column:
    """Return the indices of all chunks and of bridges covering the remaining lines, at most two bridges per line."""

    def select_runs(
        starts: list[int], ends: list[int], is_bridge: list[bool]
    ) -> list[int]:
        chunks = [i for i in range(len(starts)) if not is_bridge[i]]
        covered_lines = {line for i in chunks for line in range(starts[i], ends[i])}
        bridges: list[int] = []
        for i in sorted(range(len(starts)), key=lambda i: (starts[i], -ends[i])):
            if covered_lines.issuperset(range(starts[i], ends[i])) or (
                bridges and ends[i] <= ends[bridges[-1]]
            ):
                continue
            if len(bridges) > 1 and starts[i] <= ends[bridges[-2]]:
                bridges.pop()
            bridges.append(i)
        return chunks + bridges

    def select_runs_batch(
        starts: pa.Array, ends: pa.Array, is_bridge: pa.Array
    ) -> pa.Array:
        docs = zip(starts, ends, is_bridge)
        return pa.array(
            [select_runs(*(field.as_py() for field in doc)) for doc in docs],
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(select_runs_batch, "array<int>")(
        runs["first"], runs["end"], runs["is_bridge"]
    )


def _extract_run_content(candidate_docs: DataFrame) -> DataFrame:
    """Explode the texts into one row per ``run``, with its ``content`` and that content's ``hash``."""
    runs = candidate_docs.withColumn("lines", F.split("text", "\n")).select(
        "key", "lines", F.explode("runs").alias("run")
    )
    content = F.array_join(
        F.slice("lines", F.col("run.first") + 1, F.col("run.end") - F.col("run.first")),
        "\n",
    )
    return runs.select("key", "run", content.alias("content")).withColumn(
        "hash", _content_hash(F.col("content"))
    )


def _find_repeated_lines(candidate_runs: DataFrame) -> DataFrame:
    """Return, per document, the indices of the lines in runs that exactly duplicate an earlier run."""
    location = F.struct("key", "run")
    first_occurrences = candidate_runs.groupBy(
        "hash", F.col("content").alias("original")
    ).agg(F.min(location).alias("place"))
    joined = shuffle_lookup_join(candidate_runs, first_occurrences, "hash")
    duplicates = joined.filter(
        (F.col("content") == F.col("original")) & (location != F.col("place"))
    )
    line_indices = F.sequence("run.first", F.col("run.end") - 1)
    return duplicates.groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_set(line_indices))).alias("removed")
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n")


def _run_hash(line_hashes: array) -> int:
    return xxh64_intdigest(line_hashes.tobytes()) - 2**63


def _content_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _rotate_left(value: int, n_bits: int) -> int:
    return (value << n_bits | value >> (64 - n_bits)) % 2**64
