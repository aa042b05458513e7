"""Merge incremental deliveries into stored tables.

Each job initializes its table from ``source`` if it does not exist in the target. Merged rows are
written alongside the existing data, so an interrupted merge leaves the previous table readable. The
``outcome`` column records what the latest merge did to each row.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.jobs.ingest import load_dataset
from filmlake.jobs.parallel import run_concurrently
from filmlake.operators.joins import distinct_lookup_join, materialize_with_stats
from filmlake.operators.lists import union_tagged
from filmlake.operators.merging import upsert_rows, get_new_rows
from filmlake.operators.ranking import latest_per_key
from filmlake.plans import feed, main, selections
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.sources.datasets import RATING_FEED, TITLE_BASICS
from filmlake.sources.delivery import POSITION_COLUMNS, DeliverySource, open_delivery
from filmlake.storage.namespace import Namespace, Target, open_namespace
from filmlake.storage.scratch import Scratch

APPLIED_READINGS = "applied_readings"
QUARANTINED_READINGS = "set_aside_readings"


def merge_title_delivery(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    delivery: DeliverySource | None = None
) -> DataFrame:
    """Upsert delivered title files into ``title_basics`` and return the stored table.

    The last line for each title replaces its entire row; no titles are deleted. The delivery defaults
    to the one in the ``source`` folder and is staged in ``title_delivery`` and ``title_delivery_rejects``.
    """
    target = open_namespace(spark, target, "merged_titles")
    table = TITLE_BASICS.name
    if not target.has(table):
        staged_df = open_catalogue(spark, source).staged(TITLE_BASICS)
        target.create(table, staged_df.distinct().withColumn("outcome", F.lit("kept")))
    lines = load_dataset(
        open_delivery(spark, delivery or source),
        TITLE_BASICS,
        target,
        table="title_delivery",
    )

    incoming_df = lines.filter(F.col("tconst").isNotNull()).select(
        *POSITION_COLUMNS, *TITLE_BASICS.columns
    )
    changes_df = latest_per_key(incoming_df, "tconst", POSITION_COLUMNS).drop(
        *POSITION_COLUMNS
    )
    existing_df = target.read(table).dropDuplicates(["tconst"])
    return target.replace(
        table,
        upsert_rows(existing_df, changes_df, "tconst", tell_same=True),
        bucket_by="tconst",
    )


def upsert_ratings(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    readings: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest reading for each known title into ``ratings`` and return the stored table.

    A withdrawn (null) rating deletes its row. ``readings`` defaults to the feed in ``source``. Readings with
    no timestamp or an unknown title are quarantined in ``set_aside_readings`` with the reason. Each title's
    latest reading, including tombstones, is tracked in ``applied_readings``, so feeds can arrive out of order.
    """
    catalogue = open_catalogue(spark, source)
    target = open_namespace(spark, target, "merged_ratings")
    table = main.ratings.name
    if not target.has(table):
        target.create(
            table, main.ratings(catalogue).withColumn("outcome", F.lit("kept"))
        )
    readings = catalogue.staged(RATING_FEED) if readings is None else readings
    titles_df = selections.titles(catalogue).select(
        "tconst", F.lit(True).alias("known")
    )

    with Scratch(spark, "latest_readings") as scratch:
        latest_df = materialize_with_stats(
            feed.latest_readings(readings).join(titles_df, "tconst", "left"), scratch
        )
        unknown_keys_df = materialize_with_stats(
            latest_df.filter(F.col("known").isNull()).select("tconst"), scratch
        )
        unmatched_df = distinct_lookup_join(
            feed.filter_timestamped(readings), unknown_keys_df, "tconst", "left_semi"
        )
        quarantine_df = union_tagged(
            {"no_time": feed.untimed(readings), "unknown_title": unmatched_df}, "reason"
        )
        incoming_df = latest_df.filter("known").drop("known")
        run_concurrently(
            spark,
            [
                partial(_merge_readings, incoming_df, target),
                partial(_quarantine_readings, quarantine_df, target),
            ],
        )
    return target.read(table)


def _merge_readings(arrived: DataFrame, target: Namespace) -> None:
    """Merge incoming readings, writing ``applied_readings`` first so it never lags behind ``ratings``."""
    target.ensure(APPLIED_READINGS, dict(arrived.dtypes))
    applied_df = feed.latest_readings(
        target.read(APPLIED_READINGS).unionByName(arrived)
    )
    changes_df = target.replace(APPLIED_READINGS, applied_df, bucket_by="tconst").join(
        arrived, "tconst", "left_semi"
    )
    merged_df = upsert_rows(
        target.read(main.ratings.name),
        changes_df.select(*main.ratings.columns),
        "tconst",
    )
    is_tombstone = F.col("average_rating").isNull() & (F.col("outcome") != "kept")
    target.replace(
        main.ratings.name, merged_df.filter(~is_tombstone), bucket_by="tconst"
    )


def _quarantine_readings(readings: DataFrame, target: Namespace) -> None:
    target.ensure(QUARANTINED_READINGS, dict(readings.dtypes))
    target.append(
        QUARANTINED_READINGS,
        get_new_rows(readings, target.read(QUARANTINED_READINGS), "update_id"),
    )
