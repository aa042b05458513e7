"""Shared helpers for writing, exporting and auditing tables."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from filmlake.audits.claims import audit_tables
from filmlake.jobs.parallel import run_concurrently
from filmlake.operators.skew import with_scaled_shuffle_partitions
from filmlake.plans.catalogue import Catalogue, Table
from filmlake.storage.files import Folder
from filmlake.storage.namespace import Labels, Namespace

log = logging.getLogger(__name__)


def store_tables(
    catalogue: Catalogue,
    target: Namespace,
    tables: Sequence[Table],
    *,
    labels: Labels | None = None,
) -> Catalogue:
    """Overwrite the tables concurrently using their declared schemas.

    Returns a catalogue that reads them from storage, so downstream steps do not recompute them.
    """

    def write_table(table: Table) -> None:
        df = table.build(catalogue)
        buckets = catalogue.buckets(table.owner_id)
        target.replace(
            table.name,
            df,
            table.columns,
            bucket_by=table.row_id,
            buckets=buckets,
            labels=labels,
        )
        log.info("stored %s", target.qualified(table.name))

    run_concurrently(target.spark, (partial(write_table, table) for table in tables))
    return catalogue.with_stored(target, *tables)


def store_missing_tables(
    catalogue: Catalogue, target: Namespace, layers: Iterable[Sequence[Table]]
) -> Catalogue:
    """Write the tables that the catalogue does not yet read from storage, layer by layer."""
    for layer in layers:
        catalogue = store_tables(
            catalogue, target, [table for table in layer if not catalogue.stores(table)]
        )
    return catalogue


def store_audit(
    catalogue: Catalogue, target: Namespace, tables: Sequence[Table], name: str
) -> DataFrame:
    """Validate the tables' key constraints, log the results, and write them to table ``<name>_audit``.

    Foreign keys are checked against the parent table in the target if it exists, otherwise against the staged rows.
    """
    catalogue = catalogue.with_held(
        target, (parent for table in tables for parent in table.foreign_keys.values())
    )
    audit_df = target.replace(
        f"{name}_audit",
        with_scaled_shuffle_partitions(audit_tables(catalogue, tables)).hint(
            "rebalance"
        ),
    )
    for check in audit_df.collect():
        log.log(
            logging.INFO if check.ok else logging.WARNING,
            "%s: %s (%s) has %d violations",
            check.table_name,
            check.claim,
            check.key_columns,
            check.n_violations,
        )
    return audit_df


def dump_rows(rows: DataFrame, folder: Folder) -> None:
    """Write rows as JSON Lines for manual inspection."""
    rows.write.json(folder.path, ignoreNullFields=False)
