"""Test the list, ranking, integrity, merging and matching operators on small DataFrames."""

import random

import pytest
from pyspark.sql import functions as F

from filmlake.operators.integrity import (
    check_dependency,
    check_key,
    find_orphan_keys,
    find_duplicate_keys,
)
from filmlake.operators.lists import explode_list, union_tagged
from filmlake.operators.matching import best_within_one_edit
from filmlake.operators.merging import upsert_rows, get_new_rows
from filmlake.operators.ranking import latest_per_key, top_per_group
from filmlake.storage.scratch import materialize
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("options", "entries"),
    [
        ({}, ["b", "a", "b", "\\N"]),
        ({"missing": ["\\N"]}, ["b", "a", "b"]),
        ({"missing": ["\\N"], "once": True}, ["b", "a"]),
        ({"missing": ["\\N"], "literal": True}, ["b", "", " a", "b ", "\\N"]),
    ],
)
def test_explode_list(spark, options, entries):
    df = spark.createDataFrame(
        [(1, "\tb,, a,b ,\\N\n"), (2, None)], "id long, packed string"
    )
    exploded_rows = collect_sorted(
        explode_list(df, "packed", "entry", position="position", **options)
    )
    assert [(row_id, entry) for row_id, _, entry in exploded_rows] == [
        (1, entry) for entry in entries
    ]


def test_union_tagged_matches_columns_by_name(spark):
    dfs_by_tag = {
        "one": spark.sql("SELECT 1 AS a, 2 AS b"),
        "two": spark.sql("SELECT 4 AS b, 3 AS a"),
    }
    assert collect_sorted(union_tagged(dfs_by_tag, "part")) == [
        ("one", 1, 2),
        ("two", 3, 4),
    ]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group(spark, k):
    df = spark.range(5000).selectExpr("if(id < 2, NULL, 'hot') AS kind", "id")
    expected = [
        (None, 0, 2),
        (None, 1, 1),
        *(("hot", 5000 - rank, rank) for rank in range(k, 0, -1)),
    ]
    assert collect_sorted(top_per_group(df, "kind", [F.desc("id")], k)) == expected


def test_latest_per_key_keeps_whole_rows(spark):
    rows = [
        ("a", "old", 1, 9),
        ("a", None, 2, 1),
        ("a", "untimed", None, 10),
        ("b", "only", None, 0),
    ]
    df = spark.createDataFrame(rows, "key string, value string, at int, id int")
    latest_df = latest_per_key(df, "key", ["at", "id"])
    assert collect_sorted(latest_df) == [("a", None, 2, 1), ("b", "only", None, 0)]


def test_key_checks_distinguish_nulls_from_duplicates(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", None), ("a", None), ("b", 2)], "x string, y int"
    )
    assert check_key(df, ["x", "y"]).first().asDict() == {
        "n_rows": 5,
        "n_keys": 3,
        "n_distinct": 2,
        "n_null": 2,
    }
    assert collect_sorted(find_duplicate_keys(df, ["x", "y"])) == [
        ("a", None, 2),
        ("a", 1, 2),
    ]
    assert collect_sorted(check_dependency(df, "x", "y")) == [(2, 1, False)]
    assert collect_sorted(check_dependency(df, "y", "x")) == [(3, 0, True)]


def test_null_parent_key_hides_orphans_only_with_not_in_semantics(spark):
    child_df = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "key string")
    parent_df = spark.createDataFrame([("a",), (None,)], "key string")
    assert collect_sorted(find_orphan_keys({"child": child_df}, parent_df, "key")) == [
        ("x", 2)
    ]
    assert (
        collect_sorted(
            find_orphan_keys({"child": child_df}, parent_df, "key", as_not_in=True)
        )
        == []
    )
    assert collect_sorted(
        find_orphan_keys({"child": child_df}, parent_df.dropna(), "key", as_not_in=True)
    ) == [("x", 2)]


def test_upsert_rows_replaces_whole_rows(spark):
    existing_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None), (4, None)], "id int, value string"
    )
    updates_df = spark.createDataFrame(
        [(2, None), (3, None), (4, ""), (5, None)], "id int, value string"
    )
    assert collect_sorted(
        upsert_rows(existing_df, updates_df, "id", tell_same=True)
    ) == [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, None, "same"),
        (4, "", "updated"),
        (5, None, "inserted"),
    ]


@pytest.mark.parametrize("threshold", ["10m", "20k", "-1"])
def test_get_new_rows_treats_nulls_as_equal(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    existing_df = spark.range(10_000).selectExpr("id", "string(NULL) AS job")
    incoming = [(1, None), (1, "new"), (1, "new"), (10_000, None)]
    incoming = materialize(
        spark.createDataFrame(incoming, "id long, job string"), "arrived"
    )
    assert collect_sorted(get_new_rows(incoming, existing_df, ["id", "job"])) == [
        (1, "new"),
        (10_000, None),
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_best_within_one_edit_matches_brute_force(spark):
    rng = random.Random(7)

    def generate_word():
        core = "".join(rng.choices("ab\U0002000b", k=rng.randrange(6)))
        return rng.choice(
            ["{}", "{}", "{}" + "x" * 61, "y" * 30 + "{}" + "z" * 30]
        ).format(core)

    probes, entries = (
        [(i, rng.randrange(2), generate_word()) for i in range(80)] for _ in range(2)
    )
    matches_by_probe = {
        probe: [
            i
            for i, entry_year, entry_text in entries
            if entry_year == year
            and text
            and entry_text
            and edit_distance(text, entry_text) <= 1
        ]
        for probe, year, text in probes
    }
    result_df = best_within_one_edit(
        spark.createDataFrame(probes, "probe int, year int, text string"),
        spark.createDataFrame(entries, "entry int, year int, text string"),
        "text",
        "entry",
        within=["year"],
    )
    expected = {
        probe: min(matches) for probe, matches in matches_by_probe.items() if matches
    }
    assert 20 < len(expected) < 70
    assert dict(collect_sorted(result_df.select("probe", "entry"))) == expected
