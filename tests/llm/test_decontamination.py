import re
from collections import defaultdict

import pytest

from filmlake.llm import queries
from filmlake.llm.decontamination import drop_contaminated, measure_contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
    sha256,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = random_text("question", 30)
OTHER = random_text("other", 13)
BENCHMARK = [
    (9, QUESTION),
    (10, QUESTION[40:] + " and more"),
    (2, "Été"),
    (3, "two words"),
    (3, "two words"),
    (3, "one two words four five"),
    (4, "z " * 20),
    (None, OTHER),
    (5, None),
    (6, " ?! "),
]
EDGE_CASES = [
    (1, None),
    (2, ""),
    (3, QUESTION.upper().replace(" ", "_,\n")),
    (4, " ".join(QUESTION.split()[:12])),
    (5, "ÉTé été"),
    (6, "one two words four five two words"),
    (6, "one two words four five two words"),
    (6, "words two"),
    (None, OTHER),
    (7, "z " * 40 + "y " + "z " * 12),
    (8, "Été " + "y " * 19),
    (9, "Été " + "y " * 20),
    (10, random_text("long", 100_000) + " " + QUESTION),
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for start, end in (
            (i, i + n) for n in ngram_sizes for i in range(len(words) - n + 1)
        ):
            if tuple(words[start:end]) in ngram_index:
                hit_positions.update(range(start, end))
                item_ids.update(ngram_index[tuple(words[start:end])] - {None})
        digest = sha256(",".join(sorted(map(str, item_ids))))
        yield doc_id, len(words), len(hit_positions), len(item_ids), digest, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_sample_corpus_matches_brute_force(spark, sample, sample_rows):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = list(
        brute_force(
            rows, [(row["item_id"], row["text"]) for row in sample_rows("benchmark")]
        )
    )
    result_df = queries.contamination(spark, sample)
    assert_same_rows(result_df, expected)
    assert_no_python_udfs(result_df)
    assert any(row[-1] for row in expected)


def test_edge_cases_match_brute_force(spark, corpus_folder, as_if_large):
    corpus_dir = corpus_folder(
        documents=documents(spark, EDGE_CASES),
        benchmark=documents(spark, BENCHMARK, ITEMS_SCHEMA),
    )
    assert_same_rows(
        queries.contamination(spark, corpus_dir), brute_force(EDGE_CASES, BENCHMARK)
    )


def test_detects_overlap_at_end_of_long_benchmark_item(spark):
    item = random_text("long item", 100_000)
    docs_df = documents(spark, [(1, "own words " + " ".join(item.split()[-20:]))])
    result_df = measure_contamination(
        docs_df, documents(spark, [(7, item)], ITEMS_SCHEMA)
    )
    assert result_df.select("n_words", "n_hit").collect() == [(22, 20)]


def test_drops_contaminated_rows_with_multi_block_benchmark(spark):
    actual = drop_contaminated(
        documents(spark, EDGE_CASES),
        documents(spark, BENCHMARK, ITEMS_SCHEMA),
        block_bytes=4000,
    ).collect()
    expected = [
        row
        for row, result in zip(EDGE_CASES, brute_force(EDGE_CASES, BENCHMARK))
        if not result[-1]
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert [doc_id for doc_id, _ in expected] == [1, 2, 4, 6, 9, 10]
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize(("rows", "items"), [([(1, "two words")], []), ([], BENCHMARK)])
def test_empty_corpus_or_benchmark_has_no_contamination(spark, rows, items):
    result_df = measure_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert result_df.select(
        "n_words", "n_hit", "item_ids", "contaminated"
    ).collect() == [(2, 0, [], False)] * len(rows)
