"""Test that skew-safe joins match plain joins and distribute hot keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from filmlake.jobs import views
from filmlake.operators.joins import (
    distinct_partitioned_by,
    semi_join,
    anti_join,
    lookup_join,
    distinct_lookup_join,
    materialize_with_stats,
    pair_up,
)
from filmlake.operators.skew import HotKeys, input_bytes, fits_broadcast_threshold
from filmlake.reports import cast, comparison
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    write_inputs,
)

N_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are 0, a sixth are null, and the rest are rare."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 997 END AS key",
    )


@pytest.fixture
def names(spark):
    return spark.range(900).selectExpr(
        "nullif(id, 5) AS key", "concat('name ', id) AS name"
    )


@pytest.fixture
def unmerged(as_if_large, setting):
    """Force shuffle joins and disable AQE so partition sizes can be measured without coalescing."""
    setting("spark.sql.adaptive.enabled", "false")


def largest_share(rows) -> float:
    partition_sizes = [
        row[1] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_hot_keys_and_ignores_rare_keys(facts):
    assert len(HotKeys.find(facts, ["key"]).slices) == 2
    assert not HotKeys.find(facts, ["id"])
    assert not HotKeys.find(facts.filter("id < 0"), ["key"])


def test_detects_hot_keys_in_large_and_unknown_size_inputs(spark):
    large_df = spark.range(100_000_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    unknown_size_df = spark.createDataFrame([(0,)] * 5000, "key long")
    assert (
        len(HotKeys.find(large_df, ["key"]).slices)
        == len(HotKeys.find(unknown_size_df, ["key"]).slices)
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, names, any_size, how):
    assert_same_rows(
        lookup_join(facts, names, "key", how), facts.join(names, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_one_broadcastable_side(spark, facts, names, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "10k")
    large_df = spark.range(N_ROWS).selectExpr("2 * id AS key", "id AS half")
    assert (
        fits_broadcast_threshold(names)
        and not fits_broadcast_threshold(facts)
        and not fits_broadcast_threshold(large_df)
    )
    assert_same_rows(
        lookup_join(facts, names, "key", how), facts.join(names, "key", how)
    )
    assert_same_rows(
        lookup_join(names, large_df, "key", how), names.join(large_df, "key", how)
    )


def test_hot_keys_match_across_integer_widths(facts, names, as_if_large):
    int_key_df = names.withColumn("key", F.col("key").cast("int"))
    assert (
        lookup_join(facts, int_key_df, "key").count()
        == facts.join(int_key_df, "key").count()
    )


def test_lookup_join_rejects_join_types_unsafe_for_salting(facts, names):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, names, "key", "full")


def test_lookup_join_distributes_hot_keys(facts, names, unmerged):
    assert largest_share(facts.join(names, "key", "left")) > 0.33
    assert largest_share(lookup_join(facts, names, "key", "left")) < 0.2
    assert "Broadcast" not in get_physical_plan(lookup_join(facts, names, "key"))


def test_lookup_join_distributes_duplicate_rows(spark, names, unmerged):
    duplicates_df = spark.range(N_ROWS, numPartitions=40).selectExpr("0 * id AS key")
    assert largest_share(lookup_join(duplicates_df, names, "key")) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_distinct_lookup_join_deduplicates_across_partitions(
    facts, names, any_size, how
):
    assert_same_rows(
        distinct_lookup_join(facts.union(facts), names, "key", how),
        facts.join(names, "key", how),
    )


def test_distinct_lookup_join_shuffles_each_side_once_without_skew(
    facts, names, unmerged
):
    joined_df = distinct_lookup_join(facts, names, "key", "left")
    assert get_physical_plan(joined_df).count("hashpartitioning") == 2
    assert largest_share(joined_df) < 0.2


def test_heavily_duplicated_rows_are_deduplicated_before_join_shuffle(
    facts, names, unmerged
):
    duplicates_df = facts.withColumn(
        "id", F.when(F.col("key") == 0, 0).otherwise(F.col("id"))
    )
    for result_df in (
        distinct_lookup_join(duplicates_df, names, "key"),
        distinct_partitioned_by(duplicates_df, "key").join(names, "key"),
    ):
        assert (
            re.search(r"hashpartitioning\((\w+)", get_physical_plan(result_df)).group(1)
            == "id"
        )
        assert_same_rows(result_df, duplicates_df.distinct().join(names, "key"))


def test_distinct_partitioned_by_avoids_downstream_shuffle(facts, unmerged):
    counts_df = (
        distinct_partitioned_by(facts.filter("key > 0"), "key").groupBy("key").count()
    )
    assert get_physical_plan(counts_df).count("hashpartitioning") == 1


def test_pair_up_distributes_key_skewed_on_both_sides(spark, any_size, setting):
    setting("spark.sql.adaptive.enabled", "false")
    left_df = spark.range(4000).selectExpr("id AS a", "if(id % 4 = 0, id, -1) AS key")
    right_df = spark.range(4000).selectExpr(
        "id AS b", "if(id % 4 = 1, id - 1, -1) AS key"
    )
    checksum_exprs = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
    joined_df = pair_up(left_df, right_df, "key")
    assert (
        joined_df.agg(*checksum_exprs).first()
        == left_df.join(right_df, "key").agg(*checksum_exprs).first()
    )
    assert largest_share(joined_df) < 0.2


def test_pair_up_distributes_rare_key_that_dominates_join_output(
    spark, as_if_large, setting
):
    setting("spark.sql.shuffle.partitions", "16")
    left_df = spark.range(100_000).selectExpr("if(id % 66 = 0, -1, id) AS key")
    joined_df = pair_up(left_df, left_df.withColumn("other", F.col("key")), "key")
    assert joined_df.count() == 1516**2 + 100_000 - 1516
    assert largest_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "name",
    [
        "catalogue_overlap",
        "compare_genres",
        "compare_directors",
        "director_name_agreement",
    ],
)
def test_reports_avoid_skew_on_common_title(
    spark, tmp_path, as_if_large, setting, name
):
    setting("spark.sql.shuffle.partitions", "16")
    titles = list(enumerate("Common" if i % 66 == 0 else str(i) for i in range(20_000)))
    input_dir = write_inputs(
        tmp_path,
        regional_films=[
            (2000, title, f"Name {i}", None, "drama", None, None, i)
            for i, title in titles
        ],
        title_basics=[
            {"tconst": f"tt{i}", "primary_title": title, "start_year": 2000}
            for i, title in titles
        ],
        title_crew=[
            (f"tt{i}", "nm1", None)
            for i, _ in titles[:: 10 if name == "compare_directors" else 1]
        ],
        name_basics=[{"nconst": "nm1", "primary_name": "Ada Vale"}],
    )
    assert largest_share(getattr(comparison, name)(spark, input_dir)) < 0.2


def test_actor_creator_pairs_avoids_skew_on_title_with_many_credits(
    spark, tmp_path, as_if_large, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", "16")
    credits = [(f"tt{i if i % 66 else 0}", f"nm{i}") for i in range(20_000)]
    hot_title_directors = ",".join(
        person for title, person in credits if title == "tt0"
    )
    input_dir = write_inputs(
        tmp_path,
        name_basics=[{"nconst": person} for _, person in credits],
        title_basics=[{"tconst": title} for title, _ in credits],
        title_principals=[
            (title, i, person, "actor", None, None)
            for i, (title, person) in enumerate(credits)
        ],
        title_crew=[
            (title, directors, None)
            for title, directors in (
                dict(credits) | {"tt0": hot_title_directors}
            ).items()
        ],
    )
    joined_dfs = []

    def pair_up_spy(*args):
        joined_dfs.append(pair_up(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(cast, "pair_up", pair_up_spy)
    cast.actor_creator_pairs(spark, input_dir)
    assert max(map(largest_share, joined_dfs)) < 0.2


def test_gross_view_avoids_skew_on_common_title(spark, as_if_large, setting):
    setting("spark.sql.shuffle.partitions", "16")
    title_expr = "if(id % 66 = 0, 'Common', string(id))"
    year_expr = "2000 + id % 2"
    query = views.GROSS_VS_RATING.format(
        regional_titles=f"(SELECT {title_expr} AS title, {year_expr} AS release_year, id + 1 AS gross_crores FROM range(20000))",
        titles=f"(SELECT id AS tconst, {title_expr} AS primary_title, {year_expr} AS start_year FROM range(20000))",
        ratings="(SELECT id AS tconst, 1 + id % 91 / 10 AS average_rating FROM range(20000))",
        n_partitions=16,
    )
    # Strip the final DISTINCT and ORDER BY, whose shuffles would hide the partitioning of the join output.
    ctes, final_select = query.rsplit("SELECT DISTINCT", 1)
    assert (
        largest_share(spark.sql(f"{ctes} SELECT {final_select.split('ORDER BY')[0]}"))
        < 0.2
    )


def test_salt_bucket_count_scales_with_key_frequency(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 10 < 4 THEN -1 WHEN id % 10 = 4 THEN -2 ELSE id END AS key"
    )
    assert sorted(HotKeys.find(df, ["key"]).slices.values()) == [8, 32]
    left_hot_keys, right_hot_keys = HotKeys.find_grids(df, df.distinct(), ["key"])
    assert sorted(left_hot_keys.slices.values()) == [8, 32] and set(
        right_hot_keys.slices.values()
    ) == {1}


def test_salting_supports_map_columns(facts, names, as_if_large):
    with_map_df = facts.withColumn("details", F.create_map("id", "id"))
    assert (
        len(lookup_join(with_map_df, names, "key").collect())
        == facts.join(names, "key").count()
    )


def test_semi_and_anti_joins_ignore_duplicate_and_null_parent_keys(spark, any_size):
    child_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "x"), (4, None)], "id long, key string"
    )
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_sorted(semi_join(child_df, parent_df, "key")) == [(1, "a"), (2, "a")]
    assert collect_sorted(anti_join(child_df, parent_df, "key")) == [
        (3, "x"),
        (4, None),
    ]


def test_size_estimates_count_each_input_once_and_use_materialized_stats(
    facts, setting
):
    assert input_bytes(facts.join(facts, "id")) == input_bytes(facts)
    setting("spark.sql.autoBroadcastJoinThreshold", "10KB")
    filtered_df = facts.filter("id < 5")
    assert not fits_broadcast_threshold(filtered_df)
    assert fits_broadcast_threshold(materialize_with_stats(filtered_df))
