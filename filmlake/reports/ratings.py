"""Reports on title rankings by rating, runtime by rating, and vote distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import rounded_mean
from filmlake.operators.joins import lookup_join, materialize_with_stats
from filmlake.plans import selections
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.sources.datasets import TITLE_RATINGS


def best_movies(
    spark: SparkSession, source: Source, *, votes_above: int = 100, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated movies with more than ``votes_above`` votes. Null ratings sort last."""
    catalogue = open_catalogue(spark, source)
    movies = selections.titles(catalogue, F.col("title_type") == "movie")
    eligible_movies = movies.join(
        selections.ratings(catalogue, F.col("num_votes") > votes_above), "tconst"
    )
    result = eligible_movies.select("tconst", "primary_title", "average_rating")
    return result.orderBy(F.desc("average_rating"), "primary_title", "tconst").limit(k)


def worst_series(
    spark: SparkSession, source: Source, *, votes_above: int = 100, k: int = 10
) -> DataFrame:
    """Return the ``k`` lowest-rated TV series with more than ``votes_above`` votes."""
    is_series = F.col("title_type") == "tvSeries"
    series = selections.rated_titles(
        open_catalogue(spark, source), is_series, votes_above=votes_above
    )
    result = series.select("tconst", "primary_title", "average_rating")
    return result.orderBy("average_rating", "primary_title", "tconst").limit(k)


def best_popular_titles(
    spark: SparkSession, source: Source, *, votes_above: int = 1_000_000, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated popular titles. Those missing from the title table are kept with a null name."""
    catalogue = open_catalogue(spark, source)
    popular = materialize_with_stats(
        catalogue.staged(TITLE_RATINGS)
        .filter(F.col("num_votes") > votes_above)
        .distinct()
    )
    with_titles = lookup_join(
        popular,
        selections.titles(catalogue).select("tconst", "primary_title"),
        "tconst",
        "left",
    )
    result = with_titles.select(
        "primary_title", "average_rating", "num_votes"
    ).distinct()
    return result.orderBy(F.desc("average_rating"), "primary_title", "num_votes").limit(
        k
    )


def runtime_by_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the title count and mean runtime per rating bucket (the rating rounded up to an integer)."""
    titles_with_runtime = selections.rated_titles(
        open_catalogue(spark, source), F.col("runtime_minutes").isNotNull()
    )
    buckets = titles_with_runtime.groupBy(F.ceil("average_rating").alias("rating")).agg(
        rounded_mean(F.col("runtime_minutes"), 2).alias("average_runtime"),
        F.count("*").alias("n_titles"),
    )
    return buckets.orderBy(F.desc("rating"))


def approx_vote_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2500,
) -> DataFrame:
    """Estimate vote count percentiles per title type, to help choose vote thresholds.

    Each estimate is an observed vote count with a relative rank error of at most ``1 / accuracy``.
    """
    catalogue = open_catalogue(spark, source)
    titles_with_type = selections.titles(catalogue, F.col("title_type").isNotNull())
    titles_with_votes = titles_with_type.join(
        selections.ratings(catalogue, F.col("num_votes").isNotNull()), "tconst"
    )
    quantiles = F.percentile_approx(
        "num_votes", [pct / 100 for pct in percentiles], accuracy
    )
    quantile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), quantiles
    )
    per_type = titles_with_votes.groupBy("title_type").agg(
        F.count("*").alias("n_titles"), quantile_map.alias("by_pct")
    )
    estimates = per_type.select(
        "title_type", "n_titles", F.explode("by_pct").alias("pct", "num_votes")
    )
    return estimates.select("title_type", "pct", "n_titles", "num_votes")
