import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.mixing import named_weights, plan_mix, apply_mix_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
)
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def count_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        x for x in weights if budget * weights[x] / sum(weights.values()) > 2 * sizes[x]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(plan_rows):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(count_words(row.text) for row in rows)
        for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row.size, row.source_size) == (count_words(row.text), sizes[source])
            for row in rows
        )
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.size * row.n_copies for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        copy_counts = {row.n_copies for row in rows}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}


def test_sample_sources_meet_targets(spark, sample):
    result_df = queries.source_mix(spark, sample)
    rows = result_df.join(
        queries.read_table(spark, sample, "documents"), "doc_id", "right"
    ).collect()
    assert_meets_targets(rows)
    assert all(row.taken == row.size * row.n_copies for row in rows)
    assert_no_python_udfs(result_df)


def test_skewed_sources_and_edge_cases_meet_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [
        (i, "word " * (i % 9), "hot" if i % 3 else [None, "", "Z", "é", "😀"][i % 5])
        for i in range(12_000)
    ]
    rows += [
        (None, "a b", "tiny"),
        (None, "a b", "tiny"),
        (-1, None, "wordless"),
        (-2, "a\n" * 50_000, "long"),
    ]
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "size", F.lit("replaced")
    )
    plan_rows = queries.plan_standard_mix(docs_df).collect()
    assert len(plan_rows) == len(rows)
    assert_meets_targets(plan_rows)
    assert_extra_columns_preserved(plan_rows)
    assert_same_rows(queries.plan_standard_mix(docs_df.repartition(5)), plan_rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 30, "c": 160, "unwanted": 100}
    docs_df = documents(
        spark,
        [(i, "word", source) for source, size in sizes.items() for i in range(size)],
        DOCUMENTS_SCHEMA,
    )
    plan_df = plan_mix(
        docs_df, named_weights({"a": 6, "b": 3, "c": 1}), total_epochs=1, max_epochs=3
    )
    mixed_rows = apply_mix_plan(plan_df).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 30, "b": 90, "c": 180}
    assert Counter(row.epoch for row in mixed_rows if row.source == "c") == {
        1: 160,
        2: 20,
    }


def test_caps_all_sources_when_total_epochs_exceeds_max_epochs(spark):
    docs_df = documents(spark, [(1, "a", "x"), (2, "a b", "y")], DOCUMENTS_SCHEMA)
    plan_df = plan_mix(docs_df, F.sqrt("source_size"), total_epochs=9, max_epochs=2)
    assert {row.n_copies for row in plan_df.collect()} == {2}


def test_empty_table_returns_empty_mix(spark):
    assert (
        apply_mix_plan(
            queries.plan_standard_mix(documents(spark, [], DOCUMENTS_SCHEMA))
        ).collect()
        == []
    )
