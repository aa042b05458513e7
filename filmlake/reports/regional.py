"""Reports on films and performers in the regional catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.dates import month_number
from filmlake.functions.text import split_distinct, spaced_words
from filmlake.operators.integrity import count_by
from filmlake.operators.joins import lookup_join
from filmlake.plans import regional
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.sources.datasets import REGIONAL_FILMS


def dated_grossers(spark: SparkSession, source: Source) -> DataFrame:
    """Return films that have values for both release month and box office gross."""
    films = regional.regional_titles_packed(open_catalogue(spark, source))
    return films.filter(
        (F.col("release_month") != regional.NONE) & F.col("gross_crores").isNotNull()
    )


def releases_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count releases per calendar month across all years. Unknown months map to 0, not January."""
    films = open_catalogue(spark, source).staged(REGIONAL_FILMS)
    month = F.coalesce(month_number(F.col("release_month")), F.lit(0))
    releases = films.select("title", "release_year", month.alias("month_no")).distinct()
    return count_by(releases, "month_no", "n_releases")


def performer_heights(spark: SparkSession, source: Source) -> DataFrame:
    """Return performer counts and mean height per job (actor or actress)."""
    performers = regional.regional_performers(open_catalogue(spark, source))
    return performers.groupBy("job").agg(
        F.count("*").alias("n_performers"),
        F.count("height_cm").alias("n_measured"),
        F.avg("height_cm").alias("average_height_cm"),
    )


def regional_performer_films(spark: SparkSession, source: Source) -> DataFrame:
    """Return the film count and the first and last release year for each listed performer.

    Cast lists hold unordered name tokens, so a performer matches a film if its cast contains every token
    of their name. The last name token is the join key, and a post-join filter checks the rest.
    """
    catalogue = open_catalogue(spark, source)
    performers = regional.regional_performers(catalogue)
    tokenized_names = performers.select(
        "performer_name", spaced_words(F.col("performer_name")).alias("words")
    )
    name_lookup = tokenized_names.distinct().withColumn(
        "word", F.try_element_at("words", F.lit(-1))
    )

    films = (
        catalogue.staged(REGIONAL_FILMS)
        .select("title", "release_year", "cast_names")
        .distinct()
    )
    tokenized_casts = films.select(
        "title",
        "release_year",
        split_distinct(F.lower("cast_names")).alias("fragments"),
    )
    career_stats = (
        lookup_join(
            tokenized_casts.withColumn("word", F.explode("fragments")),
            name_lookup,
            "word",
        )
        .filter(F.size(F.array_except("words", "fragments")) == 0)
        .select("performer_name", "title", "release_year")
        .distinct()
        .groupBy("performer_name")
        .agg(
            F.count("*").alias("n_films"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )
    grouped_performers = performers.dropna(subset="performer_name").groupBy(
        "performer_name", "job"
    )
    return (
        career_stats.join(
            grouped_performers.agg(F.max("height_cm").alias("height_cm")),
            "performer_name",
            "right",
        )
        .select(
            "performer_name", "job", "height_cm", "n_films", "first_year", "last_year"
        )
        .fillna({"n_films": 0})
    )
