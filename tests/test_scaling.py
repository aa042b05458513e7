"""Test that partition counts scale with input size and that jobs avoid unnecessary shuffles."""

import random
import re
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import functions as F

from filmlake.audits import keys, keys_sql
from filmlake.jobs import refresh, refresh_sql, updating, updating_sql
from filmlake.learning import director_links
from filmlake.operators import matching
from filmlake.operators.graph import components, propagation
from filmlake.operators.graph.layout import sender
from filmlake.operators.joins import drop_orphans
from filmlake.reports import cast, cast_sql
from filmlake.storage.namespace import Namespace
from filmlake.storage.scratch import Scratch, materialize
from tests.awkward_rows import TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    write_inputs,
)


def force_partition_scaling(input_dir: str, setting) -> None:
    """Lower the advisory partition size so the credits need nine partitions, one more than the session's eight."""
    n_bytes = Path(input_dir, "title_principals.parquet").stat().st_size
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(n_bytes * 9 // 5))


@pytest.fixture
def oversized(awkward, setting):
    force_partition_scaling(awkward, setting)
    return awkward


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the physical plans of intermediate tables in write order."""
    plans, original_save = [], Scratch.save

    def spy_save(scratch, df):
        plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", spy_save)
    return plans


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of the latest ``Namespace.replace`` call for each table."""
    plans = {}
    original_replace = Namespace.replace
    stdout_lock = Lock()

    def spy_replace(namespace, table, df, *args, **kwargs):
        # Tables are written from multiple threads, and all plans are captured from the same stdout.
        with stdout_lock:
            plans[table] = get_physical_plan(df)
        return original_replace(namespace, table, df, *args, **kwargs)

    monkeypatch.setattr(Namespace, "replace", spy_replace)
    return plans


def parse_shuffles(plan: str) -> list[tuple[str, int]]:
    """Return the key columns and partition count of each hash-partitioned shuffle."""
    matches = re.findall(r"Arguments: hashpartitioning\((.*), (\d+)\)", plan)
    return [
        (re.sub(r"#\d+L?", "", columns), int(n_partitions))
        for columns, n_partitions in matches
    ]


def max_shuffle_partitions(key: str, plan: str) -> int:
    return max(
        n_partitions for columns, n_partitions in parse_shuffles(plan) if columns == key
    )


def test_large_refresh_shuffles_credits_once_and_audits_composite_keys_without_shuffle(
    spark, oversized, stored_plans
):
    assert_matches_sql(
        refresh.refresh_main_catalogue(spark, oversized),
        oversized,
        refresh_sql.REFRESH_MAIN_CATALOGUE,
    )
    assert max_shuffle_partitions("tconst", stored_plans["roles_packed"]) > 8
    assert parse_shuffles(stored_plans["title_characters"]) == []
    assert not [
        columns
        for columns, _ in parse_shuffles(stored_plans["main_audit"])
        if "value_1" in columns
    ]


def test_drop_orphans_removes_unmatched_rows_at_any_size(spark, any_size):
    child_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (3, "x"), (4, None)], "id long, key string"
    )
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_sorted(drop_orphans(child_df, parent_df, "key")) == [
        (1, "a"),
        (1, "a"),
    ]


def test_large_update_compares_tables_without_shuffle(
    spark, tmp_path, setting, stored_plans
):
    rng = random.Random(1)
    extra_credits = [
        (f"tt{1000 + i}", 1, "nm1", "actor", f"job {rng.random()}", None)
        for i in range(3000)
    ]
    input_dir = write_inputs(
        tmp_path,
        **{**TABLES, "title_principals": [*TABLES["title_principals"], *extra_credits]},
    )
    force_partition_scaling(input_dir, setting)
    assert_matches_sql(
        updating.update_main_catalogue(spark, input_dir),
        input_dir,
        updating_sql.UPDATE_MAIN_CATALOGUE,
    )
    assert parse_shuffles(stored_plans["main_update"]) == []


def test_credit_coverage_scales_shuffle_partitions(spark, oversized, as_if_large):
    result_df = keys.credit_coverage(spark, oversized)
    assert max_shuffle_partitions("tconst", get_physical_plan(result_df)) > 8
    assert_matches_sql(result_df, oversized, keys_sql.CREDIT_COVERAGE)


def test_find_orphans_scales_shuffle_partitions(spark, oversized, as_if_large):
    result_df = keys.find_orphans(spark, oversized)
    assert max_shuffle_partitions("tconst", get_physical_plan(result_df)) > 8
    assert_matches_sql(result_df, oversized, keys_sql.FIND_ORPHANS)


def test_oldest_title_cast_scales_shuffle_partitions(spark, oversized, as_if_large):
    result_df = cast.oldest_title_cast(spark, oversized)
    assert max_shuffle_partitions("tconst", get_physical_plan(result_df)) > 8
    assert_matches_sql(result_df, oversized, cast_sql.OLDEST_TITLE_CAST)


def test_audit_primary_keys_scales_shuffle_partitions(spark, oversized, as_if_large):
    result_df = keys.audit_primary_keys(spark, oversized)
    assert max_shuffle_partitions("nconst", get_physical_plan(result_df)) > 8
    assert_matches_sql(result_df, oversized, keys_sql.AUDIT_PRIMARY_KEYS)


def test_actor_creator_pairs_scales_join_and_aggregation_partitions(
    spark, oversized, as_if_large, saved_plans
):
    assert_matches_sql(
        cast.actor_creator_pairs(spark, oversized),
        oversized,
        cast_sql.ACTOR_CREATOR_PAIRS,
    )
    assert max_shuffle_partitions("tconst", saved_plans[-1]) > 8
    assert max_shuffle_partitions("actor, creator, crew_role", saved_plans[-1]) > 8


def test_deletion_index_excludes_names_sharing_only_a_first_name(spark, monkeypatch):
    variant_dfs = []
    original_deletions = matching._deletions

    def spy_deletions(*args):
        variant_dfs.append(original_deletions(*args))
        return variant_dfs[-1]

    monkeypatch.setattr(matching, "_deletions", spy_deletions)
    entries_df = spark.range(500).selectExpr(
        "id AS entry", "concat('alexandrina', left(md5(string(id)), 11)) AS name"
    )
    probes_df = entries_df.filter("entry = 7").selectExpr(
        "0 AS probe", "concat(name, 'x') AS name"
    )
    assert collect_sorted(
        matching.best_within_one_edit(probes_df, entries_df, "name", "entry")
    ) == [(0, 7)]
    assert sum(df.count() for df in variant_dfs) < 50


def test_director_links_are_unchanged_with_more_partitions(
    spark, awkward, request, saved_plans
):
    expected = collect_sorted(director_links.link_directors_learned(spark, awkward))
    assert_same_rows(
        director_links.link_directors_learned(
            spark, request.getfixturevalue("oversized")
        ),
        expected,
    )
    assert max_shuffle_partitions("variant, gap", "\n".join(saved_plans)) > 8


def test_find_representatives_processes_long_ids_in_multiple_blocks(spark):
    edges_df = spark.range(25_000, numPartitions=1).selectExpr(
        "lpad(id, 500) AS low", "lpad(id + 1, 500) AS high"
    )
    counts_df = components._find_representatives(edges_df, seed=0).agg(
        F.count("*"), F.count_distinct("leader")
    )
    assert collect_sorted(counts_df) == [(25_001, 2)]


def test_label_propagation_sends_only_changes_and_matches_full_recompute(
    spark, monkeypatch
):
    rng = random.Random(2)
    pairs = {
        (member, group)
        for group in range(1500)
        for member in (0, 1 + group % 8 * 5 + rng.randrange(5))
    }
    pairs |= {(1 + group % 8 * 5 + rng.randrange(7), group) for group in range(1500)}
    node_labels_df = (
        spark.range(1500).toDF("node").crossJoin(spark.range(50).toDF("label"))
    )
    tiebreakers = {
        (node, label): hash_value
        for node, label, hash_value in node_labels_df.selectExpr(
            "*", "xxhash64(node, label)"
        ).collect()
    }

    def compute_labels(edges, labels):
        degrees = Counter(src for src, _ in edges)
        votes = defaultdict(Counter)
        for src, node in edges:
            votes[node][labels[src]] += (
                int(1000 * (1 - 1 / degrees[src]) * min(1, 20 / degrees[src])) + 1
            )
        return {
            node: max(
                (n, tiebreakers[node, label], label) for label, n in votes[node].items()
            )[2]
            for node in votes
        }

    previous = None
    expected = {member: member for member, _ in pairs}
    while previous != expected:
        previous = expected
        expected = compute_labels(
            [pair[::-1] for pair in pairs], compute_labels(pairs, expected)
        )

    sent_counts = []

    @contextmanager
    def spy_sender(df, endpoint):
        with sender(df, endpoint) as send:
            yield lambda values_df: sent_counts.append(values_df.count()) or send(
                values_df
            )

    monkeypatch.setattr(propagation, "sender", spy_sender)
    edges_df = materialize(
        spark.createDataFrame(sorted(pairs), "member long, group long"), "links"
    )
    monkeypatch.setattr(
        "filmlake.operators.graph.layout._INPUT_BYTES_PER_PARTITION", 6000
    )
    assert (
        dict(collect_sorted(propagation.propagate_labels(edges_df, regular_degree=20)))
        == expected
    )
    assert sent_counts[0] == len(expected) > sent_counts[-1]


@pytest.mark.parametrize("crowd", [0, 3000])
def test_page_rank_shuffles_by_partition_id_unless_a_group_is_oversized(
    spark, monkeypatch, saved_plans, crowd
):
    rng = random.Random(4)
    pairs = {
        (group % 20 * 6 + rng.randrange(8), group)
        for group in range(300)
        for _ in range(4)
    }
    pairs |= {(member, 300) for member in range(crowd)}
    degrees, group_sizes = (Counter(endpoints) for endpoints in zip(*pairs))
    ranks = dict.fromkeys(degrees, 1.0)
    for _ in range(3):
        group_contributions = Counter()
        for member, group in pairs:
            group_contributions[group] += ranks[member] / degrees[member]
        ranks = dict.fromkeys(degrees, 0.15)
        for member, group in pairs:
            ranks[member] += 0.85 * group_contributions[group] / group_sizes[group]

    edges_df = materialize(
        spark.createDataFrame(sorted(pairs), "member long, group long"), "links"
    )
    monkeypatch.setattr(
        "filmlake.operators.graph.layout._INPUT_BYTES_PER_PARTITION", 4000
    )
    assert_same_rows(
        propagation.page_rank(edges_df, iterations=3, damping=0.85), ranks.items()
    )
    assert (
        {columns for columns, _ in parse_shuffles(saved_plans[-1])} == {"home", "part"}
    ) == (not crowd)
