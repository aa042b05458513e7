"""Test that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import re
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from filmlake.jobs.modeling_sql import MODEL_ROLES
from filmlake.sources.datasets import RATING_FEED, TITLE_PRINCIPALS
from filmlake.storage.namespace import Namespace
from filmlake.streaming import ratings, roles
from filmlake.streaming.arrivals import Arrivals
from filmlake.streaming.sinks import (
    UpsertSink,
    get_bucket_spec,
    insert_unseen,
    read_matching_rows,
)
from tests import awkward_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    write_rows,
)


class FailAfterEachWrite(Namespace):
    """Namespace that, when armed, simulates an application crash once per table, right after a write."""

    armed = False

    def __init__(self, *args):
        super().__init__(*args)
        self.stopped_at = set()

    def replace(self, table, *args, **options):
        return self._then_stop(table, super().replace(table, *args, **options))

    def append(self, table, df):
        return self._then_stop(table, super().append(table, df))

    def _then_stop(self, table, result):
        if self.armed and table not in self.stopped_at:
            self.stopped_at.add(table)
            raise OSError("planned stop")
        return result


@pytest.fixture(params=["one_run", "one_run_as_if_large", "reversed_with_stops"])
def deliver(request, spark, namespace, tmp_path):
    """Provide a function that streams rows through a job as three files and returns the target namespace."""

    def run_once(dataset, rows, start_query):
        for file_index in range(3):
            write_rows(tmp_path / f"{file_index}.parquet", dataset, rows[file_index::3])
        query = start_query(Arrivals(str(tmp_path), max_bytes_per_batch=1), namespace)
        query.awaitTermination()
        assert query.lastProgress["batchId"] == 2
        return namespace

    def run_reversed_with_restarts(dataset, rows, start_query):
        target = FailAfterEachWrite(spark, namespace.name, namespace.folder.path)
        for file_index in (2, 1, 0):
            write_rows(tmp_path / f"{file_index}.parquet", dataset, rows[file_index::3])
            while True:
                try:
                    start_query(Arrivals(str(tmp_path)), target).awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert "planned stop" in str(error)
            target.armed = True
        assert len(target.stopped_at) == 2
        return Namespace(spark, f"{namespace.name}_reopened", namespace.folder.path)

    if request.param != "one_run":
        request.getfixturevalue("as_if_large")
    return (
        run_reversed_with_restarts
        if request.param == "reversed_with_stops"
        else run_once
    )


def test_roles(awkward, deliver):
    target = deliver(
        TITLE_PRINCIPALS,
        awkward_rows.TITLE_PRINCIPALS * 2,
        lambda src, dest: roles.follow_roles(src, awkward, dest),
    )
    assert_matches_sql(target.read(roles.ROLES), awkward, MODEL_ROLES)
    assert collect_sorted(
        target.read(roles.UNKNOWN_PERSON_CREDITS).select("tconst", "nconst")
    ) == [("tt3", "nm404")]


def test_latest_ratings(deliver):
    target = deliver(
        RATING_FEED, awkward_rows.RATING_FEED * 2, ratings.follow_latest_ratings
    )
    assert collect_sorted(
        target.read(ratings.LATEST_RATINGS).select(
            "tconst", "update_id", "average_rating"
        )
    ) == [
        ("tt1", 2, 7.1),
        ("tt10", 8, None),
        ("tt2", 6, None),
        ("tt404", 9, 3.0),
        ("tt8", 7, 4.4),
    ]
    assert collect_sorted(
        target.read(ratings.UNTIMED_READINGS).select("update_id")
    ) == [(4,), (10,)]


def test_daily_activity(deliver):
    target = deliver(
        RATING_FEED, awkward_rows.RATING_FEED * 2, ratings.follow_daily_activity
    )
    daily_df = target.read(ratings.DAILY_ACTIVITY)
    assert_same_rows(
        daily_df.select(
            "snapshot_date", "n_readings", "n_withdrawn", "n_late", "average_rating"
        ),
        [
            (date(2024, 3, 1), 2, 0, 2, 3.5),
            (date(2024, 3, 2), 3, 0, 0, (7.0 + 7.1 + 4.4) / 3),
            (date(2024, 3, 3), 2, 1, 0, 3.0),
            (date(2024, 3, 10), 1, 1, 0, None),
        ],
    )


def test_genre_ratings(awkward, deliver):
    target = deliver(
        RATING_FEED,
        awkward_rows.RATING_FEED,
        lambda src, dest: ratings.follow_genre_ratings(src, awkward, dest),
    )
    report_df = target.read(ratings.GENRE_REPORT).select(
        "genre", "n_rated", "average_rating"
    )
    assert_same_rows(
        report_df,
        [("Comedy", 1, 4.4), ("Drama", 2, (7.1 + 6.0) / 2), ("drama", 1, 10.0)],
    )


def test_query_with_trigger_interval_stays_active(namespace, tmp_path):
    query = ratings.follow_latest_ratings(
        Arrivals(str(tmp_path), interval="100 milliseconds"), namespace
    )
    try:
        write_rows(tmp_path / "_incomplete", RATING_FEED, awkward_rows.RATING_FEED[:1])
        (tmp_path / "_incomplete").rename(tmp_path / "first.parquet")
        query.processAllAvailable()
        assert query.isActive and namespace.read(ratings.LATEST_RATINGS).count() == 1
    finally:
        query.stop()


def test_batch_lookup_does_not_shuffle_or_sort_bucketed_table(
    spark, namespace, as_if_large, setting
):
    namespace.ensure(
        "things",
        {"id": "bigint", "stored_value": "bigint"},
        buckets=get_bucket_spec(namespace, "id"),
    )
    for n_rows in (600, 1000):
        insert_unseen(
            namespace,
            "things",
            spark.range(n_rows).selectExpr("id", "-id AS stored_value"),
            "id",
        )
    setting("spark.sql.shuffle.partitions", "13")
    matched_df = read_matching_rows(namespace, "things", spark.range(599, 1100, 400))
    assert collect_sorted(matched_df) == [(599, -599), (999, -999)]
    plan = get_physical_plan(matched_df)
    assert "Bucketed: true" in plan and not re.search(
        r"\) (Exchange|Sort).*\nInput.*stored_value", plan
    )


def test_small_upserts_do_not_rewrite_large_table(spark, namespace, any_size):
    def make_batch(n_rows, version):
        return spark.range(n_rows, numPartitions=1).selectExpr(
            "id", f"{version} AS version", "md5(string(id)) AS value"
        )

    sink = UpsertSink(namespace, "things", "id", ["version"])
    namespace.replace(sink.store, make_batch(5000, 1))
    sink.publish()
    initial_path = namespace.receipt(sink.store).path

    for n_rows, version in [(10, 3), (20, 0), (4000, 2)]:
        sink.upsert(make_batch(n_rows, version))
    expected = [(1, 1000), (2, 3990), (3, 10)]
    assert namespace.receipt(sink.store).path == initial_path
    assert (
        collect_sorted(namespace.read("things").groupBy("version").count()) == expected
    )

    sink.upsert(make_batch(1, 0))
    assert (
        collect_sorted(namespace.read(sink.store).groupBy("version").count())
        == expected
    )
