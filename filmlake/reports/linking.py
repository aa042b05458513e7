"""Fuzzy matching of regional films to main catalogue movies by title and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import plain_form
from filmlake.operators.joins import distinct_lookup_join
from filmlake.operators.matching import best_within_one_edit, to_bounded_key
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.plans.shared import FILM_KEY
from filmlake.sources.datasets import REGIONAL_FILMS, TITLE_BASICS
from filmlake.storage.scratch import materialize


def match_catalogues_fuzzy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the closest main catalogue movie for each regional title and year, or nulls if none matches.

    Matching ignores case and punctuation, and allows an edit distance of one and a one-year gap.
    Candidates are ranked by edit distance, then ``year_gap``, then ID, all ascending. Exact title matches
    always rank first, so the more expensive fuzzy search runs only for films without one.
    """
    catalogue = open_catalogue(spark, source)
    regional_films = (
        catalogue.staged(REGIONAL_FILMS)
        .filter(F.col("title").isNotNull() & F.col("release_year").isNotNull())
        .select(*FILM_KEY, plain_form(F.col("title")).alias("form"))
        .withColumn("form_id", to_bounded_key(F.col("form")))
    )
    movies = materialize(
        catalogue.staged(TITLE_BASICS)
        .filter((F.col("title_type") == "movie") & F.col("start_year").isNotNull())
        .groupBy(
            plain_form(F.col("primary_title")).alias("form"),
            F.col("start_year").alias("year"),
        )
        .agg(F.min("tconst").alias("tconst")),
        "movie_forms",
    )

    join_keys = ["form_id", "release_year"]
    normalized_titles = (
        regional_films.filter(F.col("form") != "").select("form", *join_keys).distinct()
    )
    exact_candidates = _explode_nearby_years(normalized_titles).join(
        movies, ["form", "year"], "left"
    )
    exact_matches = materialize(
        _select_closest_match(exact_candidates, "form", *join_keys), "unedited_matches"
    )

    unmatched = _explode_nearby_years(
        exact_matches.filter(F.col("tconst").isNull()).select("form", *join_keys)
    )
    fuzzy_matches = _select_closest_match(
        best_within_one_edit(unmatched, movies, "form", "tconst", within=["year"]),
        *join_keys
    )

    matches = (
        exact_matches.dropna(subset="tconst")
        .drop("form")
        .withColumn("n_edits", F.lit(0))
    )
    matches = matches.unionByName(fuzzy_matches.withColumn("n_edits", F.lit(1)))
    linked_films = distinct_lookup_join(
        regional_films.drop("form"), matches, join_keys, "left"
    )
    return linked_films.select(
        *FILM_KEY, "tconst", F.col("n_edits").cast("bigint"), "year_gap"
    )


def _explode_nearby_years(films: DataFrame) -> DataFrame:
    years = [F.try_add("release_year", F.lit(offset)) for offset in (-1, 0, 1)]
    return films.withColumn("year", F.explode(F.array(*years)))


def _select_closest_match(candidates: DataFrame, *key_cols: str) -> DataFrame:
    """Select the ``tconst`` with the smallest ``year_gap`` per film. Both are null for unmatched films."""
    year_gap = F.abs(F.col("year") - F.col("release_year")).alias("year_gap")
    closest = F.min(F.when(F.col("tconst").isNotNull(), F.struct(year_gap, "tconst")))
    return (
        candidates.groupBy(*key_cols)
        .agg(closest.alias("closest"))
        .select(*key_cols, "closest.*")
    )
