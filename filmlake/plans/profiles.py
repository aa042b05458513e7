"""One denormalized record per title, for dashboards and search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.plans import selections
from filmlake.plans.catalogue import Catalogue, table


@table(
    {
        "tconst": "string",
        "primary_title": "string",
        "start_year": "bigint",
        "average_rating": "double",
        "num_votes": "bigint",
        "directors": "array<string>",
        "writers": "array<string>",
        "cast_names": "array<string>",
    },
    key=("tconst",),
)
def title_profiles(catalogue: Catalogue) -> DataFrame:
    """Return each title with its rating and the names of all its directors, writers and cast.

    Credits are deduplicated by title, role and person before aggregation, so each task collects
    only the entries that appear in the output record.
    """
    acting_df = selections.acting_credits(catalogue)
    cast_df = acting_df.groupBy("tconst", "nconst").agg(
        F.min("ordering").alias("position")
    )
    crew_df = selections.crew_mentions(catalogue, "director", "writer", once=True)
    credits_df = crew_df.unionByName(cast_df.withColumn("crew_role", F.lit("cast")))

    names_df = selections.people(catalogue, F.col("primary_name").isNotNull()).select(
        "nconst", "primary_name"
    )
    staged_ids_df = selections.staged_crew_ids(catalogue, "director", "writer").select(
        "nconst"
    )
    billing_df = (
        lookup_join(
            credits_df,
            names_df,
            "nconst",
            keys_like=staged_ids_df.union(acting_df.select("nconst")),
        )
        .groupBy("tconst")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "crew_role", "primary_name"))
            ).alias("billing")
        )
    )
    titles_df = selections.titles(catalogue).join(
        selections.ratings(catalogue), "tconst", "left"
    )
    return titles_df.join(billing_df, "tconst", "left").withColumns(
        {
            "directors": _character_names("director"),
            "writers": _character_names("writer"),
            "cast_names": _character_names("cast"),
        }
    )


def _character_names(role: str) -> Column:
    names = F.filter("billing", lambda credit: credit["crew_role"] == role)[
        "primary_name"
    ]
    return F.coalesce(names, F.array())
