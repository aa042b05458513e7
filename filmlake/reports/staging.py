"""Exploratory reports on staged tables. The data is not cleaned or deduplicated, so duplicate rows are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.integrity import count_by
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.sources.datasets import (
    NAME_BASICS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
)


def perfect_ratings(
    spark: SparkSession, source: Source, *, above: float = 9.9, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-voted staged ratings that exceed ``above``."""
    ratings = open_catalogue(spark, source).staged(TITLE_RATINGS)
    return (
        ratings.filter(F.col("average_rating") > above)
        .orderBy(F.desc("num_votes"), "tconst")
        .limit(k)
    )


def most_credited(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the ``k`` person IDs with the most staged credits."""
    counts = count_by(
        open_catalogue(spark, source).staged(TITLE_PRINCIPALS), "nconst", "n_credits"
    )
    return counts.orderBy(F.desc("n_credits"), "nconst").limit(k)


def earliest_people(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the first ``k`` staged people by birth year, sorted lexicographically to surface anomalous values."""
    return (
        open_catalogue(spark, source)
        .staged(NAME_BASICS)
        .orderBy("birth_year", "nconst")
        .limit(k)
    )


def oldest_adult_titles(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` oldest staged titles that are flagged as adult and have a start year."""
    titles = open_catalogue(spark, source).staged(TITLE_BASICS)
    adult_titles = titles.filter((F.col("is_adult") == 1) & (F.col("start_year") > 0))
    return adult_titles.orderBy("start_year", "tconst").limit(k)


def top_director_lists(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent ``directors`` values, without splitting lists or excluding missing values."""
    counts = count_by(open_catalogue(spark, source).staged(TITLE_CREW), "directors")
    return counts.orderBy(F.desc("n_rows"), "directors").limit(k)
