"""Reports on known-for titles: for all people, for people who share a name, and by name or ID lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.text import NULL_MARKER
from filmlake.operators.integrity import find_duplicate_keys
from filmlake.operators.joins import lookup_join, materialize_with_stats
from filmlake.operators.ranking import top_per_group
from filmlake.plans import selections
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.sources.datasets import NAME_BASICS


def known_for_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, maximum runtime and mean rating of each person's known-for titles."""
    catalogue = open_catalogue(spark, source)
    return _summarize_people(catalogue, _select_people(catalogue))


def person_summary(spark: SparkSession, source: Source, *, name: str) -> DataFrame:
    """Return the :func:`known_for_summary` row for the person whose name exactly matches ``name``.

    Returns one row of nulls if there is no match. Raises ``LookupError`` if several people match;
    use :func:`find_people` to disambiguate.
    """
    catalogue = open_catalogue(spark, source)
    matching_people = _get_people_by_name(catalogue, name)
    if matching_people.count() > 1:
        raise LookupError(f"several people are called {name!r}")
    summary_struct = (
        _summarize_people(catalogue, matching_people).select(F.struct("*")).scalar()
    )
    return spark.range(1).select(F.inline(F.array(summary_struct)))


def filmographies(
    spark: SparkSession, source: Source, *, name: str | None = None
) -> DataFrame:
    """Return each person's known-for titles, ordered by release year.

    If ``name`` is given, include only people whose name matches exactly.
    """
    catalogue = open_catalogue(spark, source)
    people = (
        _select_people(catalogue)
        if name is None
        else _get_people_by_name(catalogue, name)
    )
    titles = selections.titles(catalogue).select(
        "tconst", "primary_title", "start_year"
    )
    known_for_titles = _join_titles(
        catalogue, selections.known_for_mentions(catalogue, people), titles
    )
    result = known_for_titles.select(
        "nconst", "primary_name", "tconst", "primary_title", "start_year"
    )
    return result.orderBy("nconst", "start_year", "tconst")


def find_people(spark: SparkSession, source: Source, *, name: str) -> DataFrame:
    """Return the IDs of all people whose name exactly matches ``name``."""
    return _select_people(
        open_catalogue(spark, source), F.col("primary_name") == name
    ).select("nconst")


def titles_of_people(
    spark: SparkSession, source: Source, *, ids: Sequence[str]
) -> DataFrame:
    """Return the distinct known-for titles of the given people, ordered by release year."""
    catalogue = open_catalogue(spark, source)
    titles = _get_known_for_titles(catalogue, ids, selections.titles(catalogue))
    return titles.select("tconst", "primary_title", "genre", "start_year").orderBy(
        "start_year", "tconst"
    )


def rating_of_people(
    spark: SparkSession, source: Source, *, ids: Sequence[str]
) -> DataFrame:
    """Return one row with the mean rating of the given people's distinct known-for titles."""
    catalogue = open_catalogue(spark, source)
    rated_titles = _get_known_for_titles(
        catalogue, ids, selections.rated_titles(catalogue)
    )
    return rated_titles.agg(F.avg("average_rating").alias("average_rating"))


def small_cast_hits(
    spark: SparkSession,
    source: Source,
    *,
    votes_above: int = 100_000,
    cast_below: int = 30,
    k: int = 50,
) -> DataFrame:
    """Return people known for the highest-rated popular titles with fewer than ``cast_below`` known-for mentions."""
    catalogue = open_catalogue(spark, source)
    popular = materialize_with_stats(
        selections.ratings(catalogue, F.col("num_votes") > votes_above)
    )
    hits = materialize_with_stats(
        lookup_join(
            popular,
            selections.titles(catalogue).select("tconst", "primary_title"),
            "tconst",
        )
    )
    mentions = _join_titles(
        catalogue,
        selections.known_for_mentions(catalogue, _select_people(catalogue)),
        hits,
    )
    # Cap mentions at ``cast_below`` per title to avoid large window partitions. The filter stays exact:
    # titles that reach the cap are excluded anyway, and titles below it retain all their mentions.
    capped_mentions = top_per_group(mentions, "tconst", ["nconst"], cast_below)
    with_cast_size = capped_mentions.withColumn(
        "cast_size", F.count("*").over(Window.partitionBy("tconst"))
    )
    return (
        with_cast_size.filter(F.col("cast_size") < cast_below)
        .select(
            "primary_title", "average_rating", "num_votes", "nconst", "primary_name"
        )
        .distinct()
        .orderBy(F.desc("average_rating"), "primary_title", "num_votes", "nconst")
        .limit(k)
    )


def namesake_titles(spark: SparkSession, source: Source) -> DataFrame:
    """For each name that several people share, the titles that any of them is known for."""
    catalogue = open_catalogue(spark, source)
    titles = selections.titles(catalogue).select(
        "tconst", "primary_title", "genre", "start_year"
    )
    return _get_titles_per_name(catalogue, _get_namesakes(catalogue), titles).select(
        "primary_name", *titles.columns
    )


def namesake_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """For each name that several people share, their ids and the mean rating of their known titles."""
    catalogue = open_catalogue(spark, source)
    namesakes = materialize_with_stats(_get_namesakes(catalogue))
    ids_by_name = namesakes.groupBy("primary_name").agg(
        F.sort_array(F.collect_list("nconst")).alias("nconsts")
    )
    rated_titles = selections.rated_titles(catalogue).select("tconst", "average_rating")
    avg_ratings = (
        _get_titles_per_name(catalogue, namesakes, rated_titles)
        .groupBy("primary_name")
        .agg(
            F.count("*").alias("n_titles"),
            F.avg("average_rating").alias("average_rating"),
        )
    )
    return ids_by_name.join(avg_ratings, "primary_name", "left").fillna({"n_titles": 0})


def _select_people(catalogue: Catalogue, condition: Column | None = None) -> DataFrame:
    return selections.people(catalogue, condition).select(
        "nconst", "primary_name", "known_for_titles"
    )


def _get_people_by_name(catalogue: Catalogue, name: str) -> DataFrame:
    return materialize_with_stats(
        _select_people(catalogue, F.col("primary_name") == name)
    )


def _join_titles(
    catalogue: Catalogue, mentions: DataFrame, titles: DataFrame
) -> DataFrame:
    return lookup_join(
        mentions, titles, "tconst", keys_like=selections.staged_known_for_ids(catalogue)
    )


def _summarize_people(catalogue: Catalogue, people: DataFrame) -> DataFrame:
    titles = selections.titles(catalogue).join(
        selections.ratings(catalogue), "tconst", "left"
    )
    mentions = selections.known_for_mentions(catalogue, people, once=True).select(
        "nconst", "tconst"
    )
    person_stats = (
        _join_titles(
            catalogue,
            mentions,
            titles.select("tconst", "runtime_minutes", "average_rating"),
        )
        .groupBy("nconst")
        .agg(
            F.count("*").alias("n_titles"),
            F.max("runtime_minutes").alias("longest_minutes"),
            F.avg("average_rating").alias("average_rating"),
        )
    )
    return (
        people.select("nconst", "primary_name")
        .join(person_stats, "nconst", "left")
        .fillna({"n_titles": 0})
    )


def _get_known_for_titles(
    catalogue: Catalogue, ids: Sequence[str], titles: DataFrame
) -> DataFrame:
    mentions = selections.known_for_mentions(
        catalogue, _select_people(catalogue, F.col("nconst").isin(list(ids)))
    )
    return lookup_join(
        materialize_with_stats(mentions.select("tconst").distinct()), titles, "tconst"
    )


def _get_namesakes(catalogue: Catalogue) -> DataFrame:
    people = _select_people(catalogue, F.col("primary_name") != NULL_MARKER)
    duplicate_names = find_duplicate_keys(people, "primary_name").select("primary_name")
    return lookup_join(
        people,
        duplicate_names,
        "primary_name",
        "left_semi",
        keys_like=catalogue.staged(NAME_BASICS),
    )


def _get_titles_per_name(
    catalogue: Catalogue, people: DataFrame, titles: DataFrame
) -> DataFrame:
    mentions = (
        selections.known_for_mentions(catalogue, people)
        .select("primary_name", "tconst")
        .distinct()
    )
    return _join_titles(catalogue, mentions, titles)
