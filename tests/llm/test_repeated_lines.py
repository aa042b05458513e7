import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmlake.llm import queries, repeated_lines
from filmlake.llm.repeated_lines import ChunkingConfig, remove_repeated_chunks
from filmlake.storage.scratch import Scratch
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text
from tests.support import assert_same_rows


def lines(seed, n):
    return [random_text((seed, i), 6) for i in range(n)]


PASSAGE = lines("passage", 40)
PARAGRAPH = random_text("paragraph", 60)
EDGE_CASES = [
    (1, None),
    (2, ""),
    (3, "\n\n\n"),
    (4, "\n\n\n"),
    (5, "\n".join(PASSAGE)),
    (5, "\n".join(PASSAGE)),
    (6, "\n".join(PASSAGE)),
    (None, "\n".join(PASSAGE)),
    (7, PASSAGE[0]),
    (8, f"é\n{PARAGRAPH}"),
    (9, f"{PARAGRAPH}\nits own line\n"),
    (10, "\n".join(2 * lines("long", 10_000))),
]


def chunks(lines):
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        curr ^ ((prev << 1 | prev >> 63) % 2**64)
        for prev, curr in zip([0, *hashes], hashes)
    ]
    boundaries = [
        0,
        *(
            i
            for i in range(2, len(lines) - 1)
            if rolling_hashes[i] < min(rolling_hashes[i - 1], rolling_hashes[i + 1])
        ),
        len(lines),
    ]
    line_ranges = [
        range(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if sum(bool(line.strip()) for line in lines[start:end]) > 1
        and len("\n".join(lines[start:end])) >= 32
    ]
    for i in (i for i, line in enumerate(lines) if line.strip()):
        for step in (1, -1):
            j, n_words = i, 0
            while (
                0 <= j < len(lines)
                and (n_words := n_words + len(lines[j].split())) <= 50
            ):
                j += step
            line_ranges += [range(min(i, j), max(i, j) + 1)] if n_words > 50 else []
    return sorted(set(line_ranges), key=lambda line_range: line_range.start)


def brute_force(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        all_lines, removed_indices = (text or "").split("\n"), set()
        for line_range in chunks(all_lines):
            content = tuple(all_lines[i] for i in line_range)
            removed_indices.update(line_range if content in seen else ())
            seen.add(content)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(all_lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            len(removed_indices),
        )
    return [results[row] for row in rows]


def test_realistic_corpus_matches_brute_force(spark, sample, sample_rows):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    )
    assert_same_rows(queries.deduplicated_lines(spark, sample), expected)
    assert 0 < sum(n_removed > 0 for _, _, n_removed in expected) < len(expected) / 4


def test_edge_cases_match_brute_force(spark, as_if_large):
    actual = remove_repeated_chunks(documents(spark, EDGE_CASES)).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in actual],
        brute_force(EDGE_CASES),
    )
    changed_texts = {row.doc_id: row.text for row in actual if row.n_removed_lines}
    assert changed_texts.pop(10).count("\n") == pytest.approx(10_000, abs=20)
    assert changed_texts == {6: "", None: "", 9: "its own line\n"}
    assert_extra_columns_preserved(actual)


def test_removes_duplicate_passage_at_any_offset(spark):
    rows = [
        (n, "\n".join([*lines(("before", n), n), *PASSAGE, *lines(("after", n), 3)]))
        for n in range(8)
    ]
    for row in remove_repeated_chunks(documents(spark, rows)).collect():
        remaining_lines = row.text.split("\n")
        assert len(set(remaining_lines) - set(PASSAGE)) == row.doc_id + 3
        assert row.n_removed_lines == (len(PASSAGE) if row.doc_id else 0)


def test_fully_removes_duplicate_passages_over_fifty_words_for_any_line_lengths(spark):
    line_layouts = [
        [51],
        [25, 26],
        [1, 200, 1],
        [3, 0, 0, 45, 0, 3],
        [1] * 51,
        [1] * 300,
        [17, 17, 17],
        [49, 1, 1, 49],
    ]
    rows, expected = [], []
    for case_id, word_counts in enumerate(line_layouts):
        passage = [
            " ".join(f"w{case_id}_{i}_{j}" for j in range(n_words))
            for i, n_words in enumerate(word_counts)
        ]
        for offset in range(6):
            doc_id = 10 * case_id + offset
            before = lines(("before", doc_id), offset)
            after = lines(("after", doc_id), 5 - offset)
            rows.append((doc_id, "\n".join(before + passage + after)))
            expected.append((doc_id, "\n".join(before + after)) if offset else rows[-1])
    assert_same_rows(
        remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_compared_line_count_is_bounded_for_overlapping_chunks(spark):
    texts_df = spark.createDataFrame(
        [(key, "la\n" * 5000 + "fin") for key in range(3)], "key int, text string"
    )
    chunks_df = texts_df.select("key", F.inline(ChunkingConfig().chunks(F.col("text"))))
    with Scratch(spark, "test") as scratch:
        for row in repeated_lines._find_duplicate_candidates(
            chunks_df, scratch
        ).collect():
            assert 5000 <= sum(run.end - run.first for run in row.runs) <= 3 * 5000


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        repeated_lines, "_run_hash", lambda line_hashes: len(line_hashes) % 2
    )
    monkeypatch.setattr(
        repeated_lines, "_content_hash", lambda content: F.length(content) % 2
    )
    rows = [(i, "\n".join(lines(i % 4, 9))) for i in range(6)]
    result_df = remove_repeated_chunks(documents(spark, rows)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_same_rows(
        result_df, [(i, text, 0) if i < 4 else (i, "", 9) for i, text in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
