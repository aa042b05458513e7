"""Incrementally update tables and reports from the ratings feed.

Late-arriving readings are never dropped, and results are unaffected by duplicates, micro-batch
boundaries or restarts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmlake.jobs.parallel import run_concurrently
from filmlake.operators.merging import get_new_rows
from filmlake.operators.ranking import latest_per_key
from filmlake.plans import feed, selections
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.sources.datasets import RATING_FEED
from filmlake.storage.columns import create_empty_df
from filmlake.storage.namespace import Namespace
from filmlake.storage.scratch import Scratch
from filmlake.streaming.arrivals import Arrivals
from filmlake.streaming.sinks import (
    UpsertSink,
    RunningTotalsSink,
    get_bucket_spec,
    insert_unseen,
    read_matching_rows,
)

LATEST_RATINGS = "latest_ratings"
UNTIMED_READINGS = "untimed_readings"
DAILY_ACTIVITY = "daily_rating_activity"
COUNTED_READINGS = "counted_readings"
CURRENT_RATINGS = "current_ratings"
GENRE_REPORT = "current_genre_ratings"


def follow_latest_ratings(readings: Arrivals, target: Namespace) -> StreamingQuery:
    """Upsert the latest reading per title into ``latest_ratings``. Withdrawals are kept with a null rating.

    Readings without a timestamp are quarantined in ``untimed_readings``.
    """
    sink = UpsertSink(target, LATEST_RATINGS, "tconst", feed.RECENCY_COLUMNS)
    target.ensure(
        sink.store,
        {
            name: dtype
            for name, dtype in RATING_FEED.columns.items()
            if name != "received_at"
        },
    )
    target.ensure(
        UNTIMED_READINGS,
        RATING_FEED.columns,
        buckets=get_bucket_spec(target, "update_id"),
    )
    sink.publish()

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert = partial(sink.upsert, feed.latest_readings(batch))
        quarantine = partial(
            insert_unseen, target, UNTIMED_READINGS, feed.untimed(batch), "update_id"
        )
        run_concurrently(target.spark, [upsert, quarantine])

    return readings.follow(RATING_FEED, target, LATEST_RATINGS, process_batch)


def follow_daily_activity(
    readings: Arrivals, target: Namespace, *, late_after_hours: int = 24
) -> StreamingQuery:
    """Maintain daily volume, withdrawals, late arrivals and mean rating in ``daily_rating_activity``.

    A late reading updates the totals for its event date. Readings are deduplicated against the ids
    in ``counted_readings``.
    """

    def get_activity_metrics(df: DataFrame) -> DataFrame:
        late_cutoff = F.col("snapshot_at") + F.make_dt_interval(
            hours=F.lit(late_after_hours)
        )
        return df.select(
            F.col("snapshot_at").cast("date").alias("snapshot_date"),
            F.lit(1).alias("n_readings"),
            F.col("average_rating").isNull().cast("int").alias("n_withdrawn"),
            (F.col("received_at") > late_cutoff).cast("int").alias("n_late"),
            *_rating_deltas(F.col("average_rating")),
        )

    report_sink = RunningTotalsSink(
        target, DAILY_ACTIVITY, "snapshot_date", "n_readings", _mean_rating()
    )
    target.ensure(
        COUNTED_READINGS,
        {"update_id": "bigint"},
        buckets=get_bucket_spec(target, "update_id"),
    )
    if not target.has(DAILY_ACTIVITY):
        report_sink.start(
            get_activity_metrics(create_empty_df(target.spark, RATING_FEED.columns))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(target.spark, "reading_batch") as scratch:
            processed_ids = read_matching_rows(target, COUNTED_READINGS, batch)
            new_readings = scratch.save(
                get_new_rows(feed.filter_timestamped(batch), processed_ids, "update_id")
            )
            # Update the report first: it skips a replayed batch, whereas the ids can still be appended on retry.
            report_sink.add(get_activity_metrics(new_readings), batch_id)
            target.append(COUNTED_READINGS, new_readings)

    return readings.follow(RATING_FEED, target, DAILY_ACTIVITY, process_batch)


def follow_genre_ratings(
    readings: Arrivals, source: Source, target: Namespace
) -> StreamingQuery:
    """Maintain the mean rating per primary genre in ``current_genre_ratings``.

    The first run initializes the report from the titles and ratings in ``source``. Each micro-batch
    then retracts the superseded ratings and adds the new ones, avoiding a full recomputation.
    """
    ratings_sink = UpsertSink(target, CURRENT_RATINGS, "tconst", feed.RECENCY_COLUMNS)
    report_sink = RunningTotalsSink(
        target, GENRE_REPORT, "genre", "n_rated", _mean_rating()
    )
    rating = F.col("average_rating")
    if not target.has(GENRE_REPORT):
        initial_ratings = _get_initial_ratings(open_catalogue(target.spark, source))
        titles = target.replace(
            ratings_sink.store,
            initial_ratings,
            buckets=get_bucket_spec(target, "tconst"),
        )
        report_sink.start(titles.select("genre", *_rating_deltas(rating)))
    ratings_sink.publish()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = read_matching_rows(target, ratings_sink.store, batch)
        with Scratch(target.spark, "reading_batch") as scratch:
            updates = scratch.save(_get_rating_updates(existing, batch))
            deltas = (
                F.struct(*_rating_deltas(rating)),
                F.struct(*_rating_deltas(F.col("old_rating"), sign=-1)),
            )
            # Update the report first: it skips a replayed batch, whereas the upsert is safe to retry.
            report_sink.add(
                updates.select("genre", F.inline(F.array(*deltas))), batch_id
            )
            ratings_sink.upsert(updates.select(*existing.columns))

    return readings.follow(RATING_FEED, target, GENRE_REPORT, process_batch)


def _rating_deltas(rating: Column, *, sign: int = 1) -> tuple[Column, Column]:
    """Return a rating's signed count and sum deltas. Sums use decimals to avoid accumulating floating-point error."""
    sum_delta = F.coalesce(sign * rating, F.lit(0)).cast("decimal(38,16)")
    return (sign * rating.isNotNull().cast("int")).alias("n_rated"), sum_delta.alias(
        "rating_sum"
    )


def _mean_rating() -> dict[str, Column]:
    return {
        "average_rating": F.try_divide(F.col("rating_sum").cast("double"), "n_rated")
    }


def _get_initial_ratings(catalogue: Catalogue) -> DataFrame:
    """Return each title that has a genre, with its staged rating, if any.

    The recency columns are null so that any reading supersedes these rows.
    """
    titles = selections.titles(catalogue, F.col("genre") != "").join(
        selections.ratings(catalogue), "tconst", "left"
    )
    null_recency_columns = (
        F.lit(None).cast(RATING_FEED.columns[name]).alias(name)
        for name in feed.RECENCY_COLUMNS
    )
    return titles.select("tconst", *null_recency_columns, "genre", "average_rating")


def _get_rating_updates(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's latest readings that supersede an existing row, with its ``genre`` and ``old_rating``."""
    old = latest_per_key(existing, "tconst", feed.RECENCY_COLUMNS).select(
        "tconst",
        "genre",
        F.col("average_rating").alias("old_rating"),
        F.struct(*feed.RECENCY_COLUMNS).alias("old_recency"),
    )
    return (
        feed.latest_readings(batch)
        .join(old, "tconst")
        .filter(F.struct(*feed.RECENCY_COLUMNS) > F.col("old_recency"))
    )
