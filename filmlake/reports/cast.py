"""Reports on cast credits and collaborations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.joins import (
    semi_join,
    anti_join,
    lookup_join,
    distinct_lookup_join,
    materialize_with_stats,
    pair_up,
)
from filmlake.operators.skew import with_scaled_shuffle_partitions
from filmlake.plans import selections
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.sources.datasets import TITLE_PRINCIPALS
from filmlake.storage.scratch import Scratch

# Estimated output-to-input size ratio of the actor-creator join. Used only to size shuffle partitions.
_PAIR_GROWTH = 2


def oldest_title_cast(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the first ``k`` credits of known people, oldest title first."""
    catalogue = open_catalogue(spark, source)
    titles_df = selections.titles(catalogue, F.col("start_year") > 0).select(
        "tconst", "start_year"
    )
    names_df = selections.people(catalogue).select("nconst", "primary_name")
    credits_df = lookup_join(
        _get_title_credits(catalogue, titles_df),
        names_df,
        "nconst",
        keys_like=catalogue.staged(TITLE_PRINCIPALS),
    )
    result_df = credits_df.select("start_year", "tconst", "nconst", "primary_name")
    return result_df.orderBy("start_year", "tconst", "nconst").limit(k)


def title_cast(
    spark: SparkSession,
    source: Source,
    *,
    title: str = "The Velmora Desk",
    after: int = 2005,
    k: int = 10
) -> DataFrame:
    """Return people credited on titles named ``title`` with ``start_year > after``, shortest runtime first.

    A title without credits, or a credit for an unknown person, produces a row with a null name.
    """
    catalogue = open_catalogue(spark, source)
    title_filter = (F.col("primary_title") == title) & (F.col("start_year") > after)
    titles_df = materialize_with_stats(
        selections.titles(catalogue, title_filter).select(
            "tconst", "primary_title", "start_year", "runtime_minutes"
        )
    )
    credits_df = materialize_with_stats(_get_title_credits(catalogue, titles_df))
    people_df = selections.people(catalogue).select(
        "nconst", "primary_name", "known_for_titles"
    )
    return (
        lookup_join(credits_df, people_df, "nconst", "left")
        .unionByName(
            anti_join(titles_df, credits_df, "tconst"), allowMissingColumns=True
        )
        .select(
            "primary_title",
            "primary_name",
            "known_for_titles",
            "start_year",
            "runtime_minutes",
        )
        .distinct()
        .orderBy("runtime_minutes", "primary_name", "known_for_titles", "start_year")
        .limit(k)
    )


def acclaimed_actors(
    spark: SparkSession,
    source: Source,
    *,
    votes_above: int = 100,
    acclaimed_from: float = 8.0
) -> DataFrame:
    """Return each actor's rated and acclaimed movie counts, mean rating and highest-rated movie."""
    catalogue = open_catalogue(spark, source)
    movies_df = selections.rated_titles(
        catalogue, F.col("title_type") == "movie", votes_above=votes_above
    )
    credits_df = selections.acting_credits(catalogue).select("tconst", "nconst")
    rating = F.col("average_rating")
    sort_key = F.struct(-rating, -F.col("num_votes"), "tconst")
    actor_stats_df = (
        distinct_lookup_join(
            credits_df, movies_df.select("tconst", rating, "num_votes"), "tconst"
        )
        .groupBy("nconst")
        .agg(
            F.count("*").alias("n_movies"),
            F.count_if(rating >= acclaimed_from).alias("n_acclaimed"),
            F.avg(rating).alias("average_rating"),
            F.min(sort_key)["tconst"].alias("best_tconst"),
        )
    )
    return (
        selections.people(catalogue)
        .select("nconst", "primary_name")
        .join(actor_stats_df, "nconst")
    )


def actor_creator_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shared title count and mean rating for each actor-director and actor-writer pair.

    The result requires a many-to-many join, so both sides are deduplicated and validated first.
    """
    catalogue = open_catalogue(spark, source)
    people_df = selections.people(catalogue).select("nconst")
    acting_df = selections.acting_credits(catalogue).select("tconst", "nconst")
    actors_df = distinct_lookup_join(acting_df, people_df, "nconst", "left_semi")

    titles_df = selections.titles(catalogue).join(
        selections.ratings(catalogue), "tconst", "left"
    )
    roles = ("director", "writer")
    crew_df = selections.crew_mentions(
        catalogue, *roles, of=titles_df.select("tconst", "average_rating"), once=True
    )
    staged_ids_df = selections.staged_crew_ids(catalogue, *roles)
    creators_df = semi_join(
        crew_df.drop("position"), people_df, "nconst", keys_like=staged_ids_df
    )

    pairs_df = (
        pair_up(
            actors_df.withColumnRenamed("nconst", "actor"),
            creators_df.withColumnRenamed("nconst", "creator"),
            "tconst",
        )
        .filter(F.col("actor") != F.col("creator"))
        .groupBy("actor", "creator", "crew_role")
        .agg(
            F.count("*").alias("n_titles"),
            F.avg("average_rating").alias("average_rating"),
        )
    )
    scaled_df = with_scaled_shuffle_partitions(pairs_df, growth=_PAIR_GROWTH)
    return (
        pairs_df if scaled_df is pairs_df else Scratch(spark, "pairs").save(scaled_df)
    )


def _get_title_credits(catalogue: Catalogue, titles: DataFrame) -> DataFrame:
    """Return one row per title in ``titles`` and distinct ``nconst`` credited on it."""
    return distinct_lookup_join(
        catalogue.staged(TITLE_PRINCIPALS).select("tconst", "nconst"), titles, "tconst"
    )
