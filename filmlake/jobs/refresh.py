"""Resumable full refresh of a catalogue."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.jobs.ingest import load_datasets
from filmlake.jobs.storing import store_audit, store_tables
from filmlake.operators.integrity import total
from filmlake.operators.lists import union_tagged
from filmlake.operators.skew import HotKeys, needed_partitions
from filmlake.plans import main, regional
from filmlake.plans.catalogue import Catalogue, Source, Table, open_catalogue
from filmlake.sources.datasets import MAIN_DATASETS, REGIONAL_DATASETS, Dataset
from filmlake.sources.delivery import Delivery
from filmlake.storage.columns import create_empty_df
from filmlake.storage.namespace import Namespace, Target, open_namespace
from filmlake.storage.scratch import new_run_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """A rebuild of a set of tables from one input snapshot, possibly spanning multiple attempts.

    Each completed table's receipt records the refresh id and attempt number. Rerunning with
    the same ``refresh_id`` skips those tables; use a new id when the input changes.
    """

    target: Namespace
    layers: Sequence[Sequence[Table]]
    refresh_id: str = field(default_factory=new_run_id)

    @property
    def tables(self) -> list[Table]:
        """All tables in the refresh, in layer order."""
        return [table for layer in self.layers for table in layer]

    def finished(self) -> dict[str, int]:
        """Map each table completed by this refresh to the 1-based attempt number that wrote it."""
        receipts = {
            table.name: self.target.receipt(table.name) for table in self.tables
        }
        return {
            name: receipt.labels["attempt"]
            for name, receipt in receipts.items()
            if receipt and receipt.labels.get("refresh_id") == self.refresh_id
        }

    def run(self, catalogue: Catalogue) -> Catalogue:
        """Write the pending tables layer by layer. A failure stops the run before the next layer."""
        completed = self.finished()
        labels = {
            "refresh_id": self.refresh_id,
            "attempt": max(completed.values(), default=0) + 1,
        }
        log.info("refresh %(refresh_id)s, attempt %(attempt)d", labels)
        for layer in self.layers:
            store_tables(
                catalogue,
                self.target,
                [t for t in layer if t.name not in completed],
                labels=labels,
            )
            catalogue = catalogue.with_stored(self.target, *layer)
        return catalogue

    def progress(self) -> DataFrame:
        """Return the attempt number and stored row count of each completed table."""
        counts = {
            name: self.target.read(name).agg(
                F.lit(attempt).cast("bigint").alias("finished_in_run"),
                F.count("*").alias("n_rows"),
            )
            for name, attempt in self.finished().items()
        }
        if not counts:
            return create_empty_df(
                self.target.spark,
                {
                    "table_name": "string",
                    "finished_in_run": "bigint",
                    "n_rows": "bigint",
                },
            )
        return union_tagged(counts, "table_name")


def refresh_main_catalogue(
    spark: SparkSession,
    source: Source | Delivery,
    target: Target = None,
    *,
    staging: Target = None,
    refresh_id: str | None = None,
) -> DataFrame:
    """Rebuild every table in the main catalogue and return an audit summary.

    A :class:`Delivery` is first loaded into ``staging``. Key violations do not fail the job; the full
    audit is written to table ``main_audit``. Pass the ``refresh_id`` of an interrupted run to resume it.
    """
    refresh = Refresh(
        open_namespace(spark, target, "main"), main.LAYERS, refresh_id or new_run_id()
    )
    staged = _stage_inputs(spark, source, MAIN_DATASETS, staging, refresh.refresh_id)
    catalogue = refresh.run(with_bucketing(staged, refresh.target))
    audit_df = store_audit(catalogue, refresh.target, refresh.tables, "main")
    return _summarize_audit(audit_df, main.NORMALIZED_TABLES, main.titles)


def refresh_regional_catalogue(
    spark: SparkSession,
    source: Source | Delivery,
    target: Target = None,
    *,
    staging: Target = None,
    refresh_id: str | None = None,
) -> DataFrame:
    """Rebuild the regional catalogue like :func:`refresh_main_catalogue`, writing the audit to ``regional_audit``."""
    refresh = Refresh(
        open_namespace(spark, target, "regional"),
        regional.LAYERS,
        refresh_id or new_run_id(),
    )
    catalogue = refresh.run(
        _stage_inputs(spark, source, REGIONAL_DATASETS, staging, refresh.refresh_id)
    )
    audit_df = store_audit(catalogue, refresh.target, refresh.tables, "regional")
    return _summarize_audit(audit_df, regional.NORMALIZED, regional.regional_titles)


def with_bucketing(catalogue: Catalogue, target: Namespace) -> Catalogue:
    """Return the main catalogue with a bucket count sized for its largest input, reusing the stored count if adequate.

    Bucketing is skipped if the inputs are small, the target sets its own count, or a hot key would skew a bucket.
    """
    input_dfs = [catalogue.staged(dataset) for dataset in MAIN_DATASETS]
    n_buckets = max(map(needed_partitions, input_dfs))
    receipt = target.receipt(main.roles_packed.name)
    if receipt and receipt.buckets and 2 * receipt.buckets.n_buckets >= n_buckets:
        n_buckets = receipt.buckets.n_buckets
    if (
        not n_buckets
        or target.n_buckets
        or any(HotKeys.find(df, df.columns[:1]) for df in input_dfs)
    ):
        return catalogue
    return replace(catalogue, n_buckets=n_buckets)


def _stage_inputs(
    spark: SparkSession,
    source: Source | Delivery,
    datasets: Sequence[Dataset],
    staging: Target,
    refresh_id: str,
) -> Catalogue:
    """Load CSV files or link Parquet tables into the staging namespace."""
    if not isinstance(source, Delivery | str | PathLike):
        return open_catalogue(spark, source)
    staging = open_namespace(spark, staging, "staging")
    if isinstance(source, Delivery):
        labels = {"refresh_id": refresh_id}
        receipts = [(dataset, staging.receipt(dataset.name)) for dataset in datasets]
        pending_datasets = [
            dataset
            for dataset, receipt in receipts
            if not receipt or receipt.labels != labels
        ]
        load_datasets(source, pending_datasets, staging, labels=labels)
    else:
        for dataset in datasets:
            staging.link(
                dataset.name, dataset.parquet_path(fspath(source)), dataset.columns
            )
    return open_catalogue(spark, staging)


def _summarize_audit(
    audit_df: DataFrame, tables: Sequence[Table], titles_table: Table
) -> DataFrame:
    """Report key uniqueness and the number of orphan rows (referencing an unknown title) for each table."""
    n_rows, n_keys = F.max("n_rows"), F.max("n_keys")
    return (
        audit_df.filter(F.col("table_name").isin([table.name for table in tables]))
        .groupBy("table_name")
        .agg(
            n_rows.alias("n_rows"),
            n_keys.alias("n_keys"),
            (n_rows == n_keys).alias("key_ok"),
            total(
                F.when(F.col("parent") == titles_table.name, F.col("n_violations"))
            ).alias("n_orphans"),
        )
    )
