"""Tests for batch job side effects (tables, dumps and audits), idempotency and failure recovery."""

import json
import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filmlake.jobs import merging, modeling, normalizing, publishing, updating
from filmlake.jobs.refresh import (
    Refresh,
    refresh_main_catalogue,
    refresh_regional_catalogue,
)
from filmlake.plans import main
from filmlake.plans.catalogue import open_catalogue
from filmlake.reports import comparison, genres
from filmlake.sources.datasets import RATING_FEED, TITLE_PRINCIPALS
from filmlake.sources.delivery import Delivery
from filmlake.storage.columns import to_schema_ddl
from filmlake.storage.namespace import Namespace, open_namespace
from tests.awkward_rows import CSV_FILES, march_timestamp
from tests.support import (
    assert_same_rows,
    local_path,
    get_physical_plan,
    collect_sorted,
    write_files,
    write_inputs,
)


def with_failing_column(df, column):
    """Make the column raise an error when evaluated, to simulate a job failure."""
    return df.withColumn(
        column,
        F.when(F.col("tconst") != "tt2", F.col(column)).otherwise(
            F.raise_error("stop")
        ),
    )


def test_modeling_writes_related_tables_and_audit(spark, awkward, namespace):
    modeling.model_people(spark, awkward, namespace)
    modeling.model_crew_lists(spark, awkward, namespace)
    assert namespace.read("people").columns == [
        "nconst",
        "primary_name",
        "birth_year",
        "death_year",
    ]
    assert [
        namespace.read(table).count()
        for table in ("people", "director_lists", "writer_lists")
    ] == [11, 6, 6]
    assert collect_sorted(
        namespace.read("people_packed_audit").select("table_name")
    ) == [("people",), ("people_packed",)]
    assert collect_sorted(
        namespace.read("crew_lists_audit").select("table_name", "claim", "parent", "ok")
    ) == [
        (table, *check, True)
        for table in ("crew_lists", "director_lists", "writer_lists")
        for check in (("foreign_key", "titles"), ("primary_key", None))
    ]


def test_foreign_keys_are_checked_against_the_stored_parent(spark, awkward, namespace):
    namespace.replace(
        "titles", main.titles(open_catalogue(spark, awkward)).filter("tconst != 'tt10'")
    )
    normalizing.split_directors(spark, awkward, namespace, dump=())
    assert (
        namespace.read("directs_audit").filter("parent = 'titles'").first().n_violations
        == 2
    )


def test_primary_key_conflicts_are_retained_and_reported(
    spark, tmp_path, namespace, caplog
):
    versions = [
        {"tconst": "tt1", "primary_title": name} for name in ("Draft", "Final", "Final")
    ]
    assert (
        modeling.model_titles(
            spark, write_inputs(tmp_path, title_basics=versions), namespace
        ).count()
        == 2
    )
    assert collect_sorted(
        namespace.read("titles_audit").select("n_rows", "n_keys", "ok")
    ) == [(2, 1, False)]
    warnings = [
        message
        for _, level, message in caplog.record_tuples
        if level == logging.WARNING
    ]
    assert warnings == ["titles: primary_key (tconst) has 1 violations"]


def test_reports_on_bucketed_tables_avoid_join_key_shuffle(
    spark, awkward, tmp_path, as_if_large
):
    bucketed_namespace = Namespace(spark, "bucketed", str(tmp_path), n_buckets=4)
    Refresh(bucketed_namespace, [[main.titles], [main.ratings]]).run(
        open_catalogue(spark, awkward)
    )
    reopened_namespace = Namespace(spark, "bucketed_reopened", str(tmp_path))
    catalogue = open_catalogue(spark, awkward).with_stored(
        reopened_namespace, main.titles, main.ratings
    )
    report_df = genres.genre_ratings(spark, catalogue)
    assert "hashpartitioning(tconst" not in get_physical_plan(report_df)
    assert_same_rows(report_df, genres.genre_ratings(spark, awkward))


def test_normalizing_writes_dumps_and_audit(spark, awkward, namespace):
    directs_df = normalizing.split_directors(spark, awkward, namespace)
    (run_dir,) = (local_path(namespace.folder) / "_dumps").iterdir()

    def read_dump(stage):
        lines = (
            line
            for path in (run_dir / "directs" / stage).glob("part-*")
            for line in path.read_text().splitlines()
        )
        return [tuple(json.loads(line).values()) for line in lines]

    assert_same_rows(read_dump("input"), namespace.read("director_lists"))
    assert_same_rows(read_dump("output"), directs_df)
    assert collect_sorted(
        namespace.read("directs_audit").select("key_columns", "n_violations")
    ) == [
        ("director", 0),
        ("director, tconst", 1),
        ("tconst", 0),
    ]


def test_invalid_release_dates_are_reported_with_date_parts(spark, awkward, namespace):
    normalizing.build_release_dates(spark, awkward, namespace, dump=())
    date_errors = collect_sorted(
        namespace.read("regional_date_problems").select(
            "release_month", "release_day", "problem"
        )
    )
    assert len(date_errors) == 9 and {
        ("FEB", 29, "bad_day"),
        ("SEPT", 1, "bad_month"),
    } < set(date_errors)
    assert "_dumps" not in namespace.folder.names()


def test_failed_refresh_resumes_without_rebuilding_completed_tables(
    spark, awkward, namespace
):
    catalogue = open_catalogue(spark, awkward)
    failing_catalogue = catalogue.with_staged(
        TITLE_PRINCIPALS, with_failing_column(catalogue.staged(TITLE_PRINCIPALS), "job")
    )
    assert Refresh(namespace, main.LAYERS, "monday").progress().count() == 0
    with pytest.raises(PySparkException, match="stop"):
        refresh_main_catalogue(spark, failing_catalogue, namespace, refresh_id="monday")
    assert [
        namespace.has(table) for table in ("titles", "roles_packed", "directs")
    ] == [True, False, False]
    titles_path = namespace.receipt("titles").path

    reopened_namespace = Namespace(
        spark, f"{namespace.name}_restarted", namespace.folder.path
    )
    refresh = Refresh(reopened_namespace, main.LAYERS, "monday")
    refresh.run(catalogue)
    attempts = {
        name: attempt for name, attempt, _ in collect_sorted(refresh.progress())
    }
    assert [
        attempts[name] for name in ("titles", "ratings", "roles_packed", "directs")
    ] == [1, 1, 2, 2]
    assert reopened_namespace.receipt("titles").path == titles_path
    for table in main.TABLES:
        assert_same_rows(reopened_namespace.read(table.name), table(catalogue))
    assert Refresh(reopened_namespace, main.LAYERS, "tuesday").finished() == {}


def test_regional_refresh_from_files_is_idempotent(spark, tmp_path):
    delivery = Delivery(
        spark,
        write_files(
            tmp_path, {**CSV_FILES, ("regional_actresses", "w.csv"): ["h", "Mina,1,"]}
        ),
    )
    for _ in range(2):
        assert collect_sorted(
            refresh_regional_catalogue(
                spark, delivery, "twice_modeled", staging="twice_staged"
            )
        ) == [
            ("regional_cast", 2, 2, True, 0),
            ("regional_directors", 1, 1, True, 0),
            ("regional_genres", 0, 0, True, 0),
            ("regional_performers", 1, 1, True, 0),
            ("regional_titles", 1, 1, True, 0),
        ]
    assert spark.table("twice_staged.regional_films_rejects").count() == 3
    assert collect_sorted(spark.table("twice_modeled.regional_cast")) == [
        (" Padded ", "a"),
        (" Padded ", "b"),
    ]


def test_merge_title_delivery_is_idempotent(spark, awkward, namespace):
    first_run_df = merging.merge_title_delivery(spark, awkward, namespace)
    outcomes = dict(collect_sorted(first_run_df.select("tconst", "outcome")))
    assert [outcomes[f"tt{n}"] for n in (1, 2, 3, 4, 20)] == [
        "same",
        "updated",
        "kept",
        "updated",
        "inserted",
    ]
    assert first_run_df.filter("tconst = 'tt20'").first().start_year == 2020
    second_run_df = merging.merge_title_delivery(spark, awkward, namespace)
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert collect_sorted(second_run_df.select("outcome").distinct()) == [
        ("kept",),
        ("same",),
    ]
    assert namespace.read("title_delivery_rejects").count() == 5


def test_upsert_is_atomic_and_idempotent(spark, awkward, namespace):
    first_run_df = merging.upsert_ratings(spark, awkward, namespace)
    assert collect_sorted(first_run_df.filter("outcome != 'kept'")) == [
        ("tt1", 7.1, None, "updated"),
        ("tt8", 4.4, 8, "updated"),
    ]
    assert first_run_df.filter("tconst IN ('tt2', 'tt10', 'tt404')").count() == 0
    rejected_df = namespace.read("set_aside_readings").select("update_id", "reason")
    assert collect_sorted(rejected_df) == [
        (4, "no_time"),
        (9, "unknown_title"),
        (10, "no_time"),
    ]

    failing_df = with_failing_column(
        RATING_FEED.read_parquet(spark, awkward), "num_votes"
    )
    with pytest.raises(PySparkException, match="stop"):
        merging.upsert_ratings(spark, awkward, namespace, readings=failing_df)
    assert_same_rows(namespace.read("ratings"), first_run_df)
    assert_same_rows(merging.upsert_ratings(spark, awkward, namespace), first_run_df)


@pytest.mark.parametrize("order", [1, -1])
def test_rating_upserts_are_order_independent_and_preserved_by_publishing(
    spark, awkward, namespace, order
):
    newer_feed = [
        (1, "tt1", 9.0, 9, march_timestamp(9)),
        (2, "tt2", None, 9, march_timestamp(9)),
        (3, "tt404", 1.0, 1, march_timestamp(9)),
    ]
    older_feed = [
        (4, "tt1", 2.0, 2, march_timestamp(2)),
        (5, "tt2", 2.0, 2, march_timestamp(2)),
        (6, "tt1", 1.0, 1, None),
    ]
    for feed in [newer_feed, older_feed][::order]:
        updates_df = spark.createDataFrame(
            [(*row, march_timestamp(10)) for row in feed],
            to_schema_ddl(RATING_FEED.columns),
        )
        merging.upsert_ratings(
            spark, awkward, namespace, readings=updates_df.coalesce(1)
        )
    publishing.publish_main_reports(spark, awkward, namespace)
    assert collect_sorted(
        namespace.read("ratings").filter("tconst IN ('tt1', 'tt2')").drop("outcome")
    ) == [("tt1", 9.0, 9)]
    assert collect_sorted(namespace.read("set_aside_readings").select("update_id")) == [
        (3,),
        (6,),
    ]


def test_update_backfills_rows_for_late_arriving_title_and_is_idempotent(
    spark, awkward, namespace, tmp_path
):
    title_lines = ["header", "tt404,movie,Draft", "tt404,movie,Found", ",movie,No Id"]
    files = {
        ("", "title_basics.csv"): title_lines,
        ("", "title_ratings.csv"): ["header", "tt1,2,3"],
    }
    delivery = write_files(tmp_path, files)

    def update_and_collect_changes():
        counts_df = updating.update_main_catalogue(
            spark, awkward, namespace, staging=namespace, delivery=delivery
        )
        return collect_sorted(counts_df.filter("n_added + n_removed > 0"))

    assert update_and_collect_changes() == [
        ("directs", 8, 9, 1, 0),
        ("ratings", 9, 10, 2, 1),
        ("titles", 9, 10, 1, 0),
        ("writes", 5, 6, 1, 0),
    ]
    assert (
        namespace.read("titles").filter("tconst = 'tt404'").first().primary_title
        == "Found"
    )
    assert collect_sorted(
        namespace.read("title_basics_delivery_rejects").select("line_no", "status")
    ) == [(4, "no_id")]
    assert update_and_collect_changes() == []


def test_main_views_reflect_refreshed_tables(spark, awkward, namespace):
    publishing.publish_main_reports(spark, awkward, namespace)
    namespace.replace("ratings", namespace.read("ratings").filter("tconst = 'tt10'"))
    assert collect_sorted(namespace.read("v_rated_genres")) == [("Drama", 7.5)]
    assert collect_sorted(namespace.read("v_runtime_by_rating")) == [(8, 91.0, 1)]
    assert (
        spark.catalog.getTable(f"{namespace.name}.v_most_directings").tableType
        == "VIEW"
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_cross_catalogue_views_match_reports(spark, request, tables):
    folder = request.getfixturevalue(tables)
    reporting = open_namespace(spark, None, "reporting")
    publishing.publish_cross_reports(spark, folder, reporting)
    assert_same_rows(
        reporting.read("v_shared_films_by_year"),
        comparison.shared_films_by_year(spark, folder),
    )
    assert_same_rows(
        reporting.read("v_shared_film_genres"), comparison.compare_genres(spark, folder)
    )
    assert_same_rows(
        reporting.read("v_gross_vs_rating"), comparison.gross_vs_rating(spark, folder)
    )


def test_genre_view_preserves_join_cardinality_for_skewed_key(
    spark, tmp_path, namespace
):
    films = [
        {"title": "Hot", "release_year": 2000, "genre": "drama", "gross_crores": n}
        for n in range(150)
    ]
    titles = [
        {"tconst": f"tt{n}", "primary_title": "Hot", "start_year": 2000}
        for n in range(141)
    ]
    folder = write_inputs(tmp_path, regional_films=films, title_basics=titles)
    assert ("v_shared_film_genres", 150 * 141, 1) in collect_sorted(
        publishing.publish_cross_reports(spark, folder, namespace)
    )
