"""Incrementally update the roles table as credit files arrive."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmlake.jobs.parallel import run_concurrently
from filmlake.operators.joins import distinct_lookup_join
from filmlake.plans import main
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.sources.datasets import TITLE_PRINCIPALS
from filmlake.storage.namespace import Namespace
from filmlake.storage.scratch import Scratch
from filmlake.streaming.arrivals import Arrivals
from filmlake.streaming.sinks import get_bucket_spec, insert_unseen, read_matching_rows

ROLES = main.roles_packed.name
UNKNOWN_PERSON_CREDITS = "unknown_person_credits"
KNOWN_PEOPLE = "known_people"


def follow_roles(
    credits: Arrivals, source: Source, target: Namespace
) -> StreamingQuery:
    """Append new roles to ``roles_packed`` for people who exist in ``source``.

    Duplicate roles are ignored no matter how late they arrive. Credits for unknown people are quarantined
    in ``unknown_person_credits``. People are looked up in a snapshot of ``source`` taken when the stream starts.
    """
    spark = target.spark
    role_columns = list(main.roles_packed.columns)
    _store_known_people(open_catalogue(spark, source), target)
    target.ensure(
        ROLES,
        main.roles_packed.columns,
        buckets=get_bucket_spec(target, ["tconst", "nconst"]),
    )
    target.ensure(
        UNKNOWN_PERSON_CREDITS,
        TITLE_PRINCIPALS.columns,
        buckets=get_bucket_spec(target, ["tconst", "ordering"]),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with Scratch(spark, "credit_batch") as scratch:
            people = scratch.save(
                read_matching_rows(target, KNOWN_PEOPLE, batch)
            ).withColumn("known", F.lit(True))
            joined = scratch.save(distinct_lookup_join(batch, people, "nconst", "left"))
            matched = joined.filter("known").select(*role_columns)
            unmatched = joined.filter(F.col("known").isNull())
            run_concurrently(
                spark,
                [
                    partial(insert_unseen, target, ROLES, matched, role_columns),
                    partial(
                        insert_unseen,
                        target,
                        UNKNOWN_PERSON_CREDITS,
                        unmatched,
                        ["tconst", "ordering"],
                    ),
                ],
            )

    return credits.follow(TITLE_PRINCIPALS, target, ROLES, process_batch)


def _store_known_people(catalogue: Catalogue, target: Namespace) -> None:
    """Write all person ids to a bucketed lookup table, unless it was already built from the same input files."""
    people = main.people(catalogue).select("nconst").distinct()
    input_files = sorted(people.inputFiles())
    labels = {"files": hashlib.sha256("\n".join(input_files).encode()).hexdigest()}
    if not (
        input_files
        and (commit := target.receipt(KNOWN_PEOPLE))
        and commit.labels == labels
    ):
        target.replace(
            KNOWN_PEOPLE,
            people,
            buckets=get_bucket_spec(target, "nconst"),
            labels=labels,
        )
