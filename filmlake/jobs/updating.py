"""Update the main catalogue from new dumps or an incremental delivery."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.jobs.convert import write_as_csv
from filmlake.jobs.ingest import (
    count_lines_by_status,
    load_dataset,
    load_datasets,
    record_skipped_files,
)
from filmlake.jobs.parallel import run_concurrently
from filmlake.jobs.refresh import refresh_main_catalogue, with_bucketing
from filmlake.jobs.storing import store_missing_tables
from filmlake.operators.integrity import compare_rows
from filmlake.operators.joins import anti_join, materialize_with_stats
from filmlake.operators.lists import union_tagged
from filmlake.operators.ranking import latest_per_key
from filmlake.operators.skew import with_scaled_shuffle_partitions
from filmlake.plans import main
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.session import rebind_to_session, clone_session
from filmlake.sources.csv_lines import ERROR_STATUSES, LOADED
from filmlake.sources.datasets import (
    MAIN_DATASETS,
    NAME_BASICS,
    TITLE_PRINCIPALS,
    Dataset,
)
from filmlake.sources.delivery import (
    POSITION_COLUMNS,
    Delivery,
    DeliverySource,
    open_delivery,
)
from filmlake.storage.namespace import Namespace, Target, open_namespace
from filmlake.storage.scratch import Scratch

# Columns used to match incoming records to the staged rows they replace.
_MERGE_KEYS = dict.fromkeys(MAIN_DATASETS, ("tconst",)) | {
    NAME_BASICS: ("nconst",),
    TITLE_PRINCIPALS: ("tconst", "ordering"),
}


def dumps_to_catalogue(
    spark: SparkSession,
    source: DeliverySource,
    target: Target = None,
    *,
    staging: Target = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Convert a folder of TSV dumps to CSV, stage the five main datasets, and rebuild the catalogue from only those.

    Dumps of other datasets are converted but not staged, and are listed with unrecognised files in
    ``skipped_files``. Returns loaded and rejected counts for each dataset, and row, distinct key and
    orphan (unknown title) counts for each normalized table.
    """
    dumps = replace(open_delivery(spark, source, "tsv"), skip_unrecognised=True)
    staging = open_namespace(spark, staging, "staging")
    record_skipped_files(dumps, MAIN_DATASETS, staging)
    delivery = write_as_csv(
        dumps, list(dict.fromkeys([*MAIN_DATASETS, *dumps.datasets()])), csv_folder
    )
    load_counts = count_lines_by_status(
        load_datasets(delivery, MAIN_DATASETS, staging)
    ).select(
        F.col("dataset").alias("table_name"),
        F.col(f"n_{LOADED}").alias("n_rows"),
        sum(F.col(f"n_{status}") for status in ERROR_STATUSES).alias("n_rejected"),
    )
    return load_counts.unionByName(
        refresh_main_catalogue(spark, staging, target).drop("key_ok"),
        allowMissingColumns=True,
    )


def update_main_catalogue(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    staging: Target = None,
    delivery: DeliverySource | None = None,
) -> DataFrame:
    """Upsert a CSV delivery into the main staging tables, rebuild the catalogue, and return change counts.

    Tables missing from ``staging`` and ``target`` are bootstrapped from ``source``, whose folder also holds the
    default delivery. The last record for a key replaces all staged rows with that key. Nothing is deleted, so ratings,
    crew and credits appear once a late-arriving title or person is loaded. Each dataset's lines are written to
    ``<dataset>_delivery``, and those that are malformed or missing a key to ``<dataset>_delivery_rejects``.

    The upsert is idempotent, so an interrupted update can be completed by rerunning it. Returns table
    ``main_update``, with the before, after, added and removed row counts of each normalized table.
    """
    staging, target = open_namespace(spark, staging, "staging"), open_namespace(
        spark, target, "main"
    )
    initial, staged = open_catalogue(spark, source), open_catalogue(spark, staging)
    unstaged = [dataset for dataset in MAIN_DATASETS if not staging.has(dataset.name)]
    inputs = with_bucketing(
        Catalogue(
            lambda dataset: (initial if dataset in unstaged else staged).staged(dataset)
        ),
        target,
    )
    run_concurrently(
        spark,
        (partial(_stage_dataset, inputs, dataset, staging) for dataset in unstaged),
    )
    staged = replace(staged, n_buckets=inputs.n_buckets)
    store_missing_tables(staged.with_held(target, main.TABLES), target, main.LAYERS)
    snapshots = {
        table.name: target.snapshot(table.name) for table in main.NORMALIZED_TABLES
    }

    delivery = open_delivery(spark, delivery or source)
    incoming_datasets = [
        dataset for dataset in delivery.datasets() if dataset in MAIN_DATASETS
    ]
    record_skipped_files(delivery, incoming_datasets, staging)
    run_concurrently(
        spark,
        (
            partial(_upsert_delivery, delivery, dataset, staging, staged)
            for dataset in incoming_datasets
        ),
    )
    refresh_main_catalogue(spark, staging, target)

    diff_df = union_tagged(
        {name: compare_rows(df, target.read(name)) for name, df in snapshots.items()},
        "table_name",
    )
    change_counts = diff_df.select(
        "table_name",
        (F.col("n_unchanged") + F.col("n_removed")).alias("n_before"),
        (F.col("n_unchanged") + F.col("n_added")).alias("n_after"),
        "n_added",
        "n_removed",
    )
    return target.replace("main_update", with_scaled_shuffle_partitions(change_counts))


def _stage_dataset(inputs: Catalogue, dataset: Dataset, staging: Namespace) -> None:
    staging.create(
        dataset.name,
        inputs.staged(dataset),
        buckets=inputs.buckets(_MERGE_KEYS[dataset][0]),
    )


def _upsert_delivery(
    delivery: Delivery, dataset: Dataset, staging: Namespace, staged: Catalogue
) -> None:
    merge_keys = _MERGE_KEYS[dataset]
    lines_df = load_dataset(
        delivery,
        replace(dataset, ids=merge_keys),
        staging,
        table=f"{dataset.name}_delivery",
    )
    valid_df = lines_df.filter(F.col("status") == LOADED).select(
        *POSITION_COLUMNS, *dataset.columns
    )
    with Scratch(staging.spark, "delivered_rows") as scratch:
        updates_df = staged.placed(
            materialize_with_stats(
                latest_per_key(valid_df, merge_keys, POSITION_COLUMNS).drop(
                    *POSITION_COLUMNS
                ),
                scratch,
            ),
            merge_keys[0],
        )
        unchanged_df = anti_join(
            staging.read(dataset.name).select(*dataset.columns), updates_df, merge_keys
        )
        merged_df = staged.placed(unchanged_df, merge_keys[0]).unionByName(updates_df)
        if staged.n_buckets:
            # Avoid shuffling credits, which are bucketed by only a subset of their join keys.
            spark_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
            merged_df = rebind_to_session(
                clone_session(staging.spark, spark_conf), merged_df
            )
        staging.replace(
            dataset.name, merged_df, buckets=staged.buckets(merge_keys[0]), placed=True
        )
