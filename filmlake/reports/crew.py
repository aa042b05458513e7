"""Reports on directors and writers.

Credits are aggregated by person id before the join to people, to avoid skew. Even a director
credited on a third of all titles then contributes only one row to the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import split_distinct
from filmlake.operators.integrity import count_by
from filmlake.operators.joins import with_join_hint, lookup_join, materialize_with_stats
from filmlake.plans import selections
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue


def prolific_directors(
    spark: SparkSession, source: Source, *, above: int = 2000, k: int = 30
) -> DataFrame:
    """Return the top ``k`` people by directing credits, among those with more than ``above``."""
    directors_df = _get_people_above_credit_count(
        open_catalogue(spark, source), above, "director"
    )
    return directors_df.orderBy(F.desc("n_credits"), "nconst").limit(k)


def prolific_creators(
    spark: SparkSession, source: Source, *, above: int = 3000
) -> DataFrame:
    """Return people with more than ``above`` writing and directing credits combined.

    Writing and directing the same title counts as two credits.
    """
    creators_df = _get_people_above_credit_count(
        open_catalogue(spark, source), above, "director", "writer"
    )
    return creators_df.orderBy(F.desc("n_credits"), "nconst")


def directors_born_in(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    require_credit: bool = True
) -> DataFrame:
    """Return people born in ``year`` who directed a known title, with their listed professions.

    If ``require_credit`` is false, return everyone born in that year.
    """
    catalogue = open_catalogue(spark, source)
    people_df = selections.people(catalogue, F.col("birth_year") == year)
    if require_credit:
        directors_df = (
            selections.crew_mentions(catalogue, "director").select("nconst").distinct()
        )
        people_df = people_df.join(with_join_hint(directors_df), "nconst", "left_semi")
    return people_df.select("nconst", "primary_name", "primary_profession")


def whole_list_filter_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Count the titles each director and writer loses if crew lists are validated before being split.

    An unsplit list equals a person's id only when that person is its sole entry, so such a check drops
    every shared credit. ``n_whole`` counts the retained titles and ``n_lost`` the dropped ones.
    """
    catalogue = open_catalogue(spark, source)
    crew_df = selections.crew_lists(catalogue, "director", "writer")
    counts_df = (
        crew_df.withColumn("nconst", F.explode(split_distinct(F.col("crew"))))
        .groupBy("crew_role", "nconst")
        .agg(
            F.count("*").alias("n_titles"),
            F.count_if(F.col("crew") == F.col("nconst")).alias("n_whole"),
        )
    )
    valid_df = counts_df.join(
        with_join_hint(selections.people(catalogue)), "nconst", "left_semi"
    )
    n_lost = F.col("n_titles") - F.col("n_whole")
    return valid_df.select(
        "crew_role", "nconst", "n_titles", "n_whole", n_lost.alias("n_lost")
    )


def _get_people_above_credit_count(
    catalogue: Catalogue, above: int, *roles: str
) -> DataFrame:
    counts_df = count_by(
        selections.crew_mentions(catalogue, *roles), "nconst", "n_credits"
    )
    above_threshold_df = materialize_with_stats(
        counts_df.filter(F.col("n_credits") > above)
    )
    names_df = selections.people(catalogue).select("nconst", "primary_name")
    return lookup_join(above_threshold_df, names_df, "nconst").select(
        "nconst", "primary_name", "n_credits"
    )
