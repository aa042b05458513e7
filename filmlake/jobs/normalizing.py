"""Jobs that each normalize one modeled table.

Every job overwrites its table, writes a key audit to ``<table>_audit``, and returns the stored
table. Rows from the stages listed in ``dump`` are also exported as text to
``_dumps/<run time>/<table>/<stage>`` in the target folder; pass ``dump=()`` to skip the export.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmlake.jobs.parallel import run_concurrently
from filmlake.jobs.storing import (
    dump_rows,
    store_audit,
    store_missing_tables,
    store_tables,
)
from filmlake.plans import main, regional
from filmlake.plans.catalogue import Catalogue, Source, Table, open_catalogue
from filmlake.storage.namespace import Namespace, Target, open_namespace
from filmlake.storage.scratch import new_run_id

log = logging.getLogger(__name__)

Stages = Collection[str]
ALL_STAGES = ("input", "output")


def normalize(
    catalogue: Catalogue, target: Namespace, table: Table, *, dump: Stages = ALL_STAGES
) -> Catalogue:
    """Store the denormalized input table if missing, then ``table``, then write the dumps and audit."""
    catalogue = store_tables(
        store_missing_tables(catalogue, target, [[table.unpacks]]), target, [table]
    )
    tables_by_stage = {"input": table.unpacks, "output": table}
    folder = target.folder / f"_dumps/{new_run_id()}/{table.name}"
    dump_actions = [
        partial(dump_rows, tables_by_stage[stage](catalogue), folder / stage)
        for stage in dump
    ]
    run_concurrently(
        target.spark,
        [partial(store_audit, catalogue, target, [table], table.name), *dump_actions],
    )
    return catalogue


def split_directors(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Explode director lists into title-director pairs, validating each ID against known titles and people."""
    return _run_normalization(spark, source, target, main.directs, dump)


def split_writers(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Explode writer lists into title-writer pairs, validating each ID against known titles and people."""
    return _run_normalization(spark, source, target, main.writes, dump)


def split_known_for(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Explode known-for lists into one row per person and title."""
    return _run_normalization(spark, source, target, main.known_for, dump)


def split_professions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Explode profession lists into one row per person and profession."""
    return _run_normalization(spark, source, target, main.professions, dump)


def first_character(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ("output",),
) -> DataFrame:
    """Extract the first character name from each role's JSON array of characters."""
    return _run_normalization(spark, source, target, main.roles, dump)


def split_regional_cast(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Explode each regional film's cast list into one row per name fragment."""
    return _run_normalization(spark, source, target, regional.regional_cast, dump)


def split_regional_directors(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Explode each regional title's director list into one row per director."""
    return _run_normalization(spark, source, target, regional.regional_directors, dump)


def first_regional_genre(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Extract the first genre from each regional genre list, as in the main catalogue."""
    return _run_normalization(spark, source, target, regional.regional_genres, dump)


def build_release_dates(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    dump: Stages = ALL_STAGES,
) -> DataFrame:
    """Build each regional film's release date from its year, month code and day.

    Films with invalid dates are retained and also recorded with their date parts in ``regional_date_problems``.
    """
    target = open_namespace(spark, target, regional.regional_titles.name)
    catalogue = normalize(
        open_catalogue(spark, source), target, regional.regional_titles, dump=dump
    )
    catalogue = store_tables(catalogue, target, [regional.regional_date_problems])
    if n_invalid_dates := regional.regional_date_problems(catalogue).count():
        log.warning("%d films have no valid release date", n_invalid_dates)
    return regional.regional_titles(catalogue)


def _run_normalization(
    spark: SparkSession, source: Source, target: Target, table: Table, dump: Stages
) -> DataFrame:
    target = open_namespace(spark, target, table.name)
    return table(normalize(open_catalogue(spark, source), target, table, dump=dump))
