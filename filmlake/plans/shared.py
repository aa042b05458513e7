"""Joins between the main and regional catalogues.

The catalogues share no id. A regional film matches every main title, of any type, with exactly the
same title and year, so the join is many-to-many and either side can be skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import semi_join, lookup_join, pair_up
from filmlake.operators.lists import explode_list
from filmlake.plans import selections
from filmlake.plans.catalogue import Catalogue
from filmlake.sources.datasets import REGIONAL_FILMS, TITLE_BASICS

FILM_KEY = ("title", "release_year")


def rename_to_film_columns(titles_df: DataFrame) -> DataFrame:
    """Rename the main title and year columns to match the regional schema."""
    return titles_df.withColumnsRenamed(
        {"primary_title": "title", "start_year": "release_year"}
    )


def main_films(catalogue: Catalogue) -> DataFrame:
    """Return main titles whose join keys, title and year, are both non-null."""
    has_join_keys = F.col("primary_title").isNotNull() & F.col("start_year").isNotNull()
    return rename_to_film_columns(selections.titles(catalogue, has_join_keys))


def unambiguous_films(catalogue: Catalogue) -> DataFrame:
    """Return the ``tconst`` for each title and year that identifies exactly one main title."""
    grouped_titles = rename_to_film_columns(catalogue.staged(TITLE_BASICS)).groupBy(
        *FILM_KEY
    )
    id_bounds_df = grouped_titles.agg(
        F.min("tconst").alias("tconst"), F.max("tconst").alias("last")
    )
    return id_bounds_df.filter(F.col("tconst") == F.col("last")).drop("last")


def match_films(regional_df: DataFrame, main_df: DataFrame) -> DataFrame:
    """Join regional rows to main rows on title and year (many-to-many)."""
    return pair_up(regional_df, main_df, FILM_KEY)


def main_directors(catalogue: Catalogue, *, of: DataFrame | None = None) -> DataFrame:
    """Return one row per credit of a known director on a main title that matches a regional film.

    The name is in ``main_director``. ``of`` specifies a subset of :func:`main_films` and defaults to all of them.
    """
    matched_df = semi_join(
        (main_films(catalogue) if of is None else of).select("tconst", *FILM_KEY),
        catalogue.staged(REGIONAL_FILMS),
        FILM_KEY,
        keys_like=rename_to_film_columns(catalogue.staged(TITLE_BASICS)),
    )
    credits_df = selections.crew_mentions(catalogue, "director", of=matched_df).select(
        "tconst", *FILM_KEY, "nconst"
    )
    names_df = selections.people(catalogue).select(
        "nconst", F.col("primary_name").alias("main_director")
    )
    return lookup_join(
        credits_df,
        names_df,
        "nconst",
        keys_like=selections.staged_crew_ids(catalogue, "director"),
    )


def film_directors(catalogue: Catalogue) -> DataFrame:
    """Return the distinct ``regional_director`` names for each title and year."""
    films_df = catalogue.staged(REGIONAL_FILMS).select(*FILM_KEY, "director")
    return explode_list(
        films_df, "director", "regional_director", literal=catalogue.literal
    ).distinct()


def grosses_and_ratings(catalogue: Catalogue) -> DataFrame:
    """Return the distinct title, year, positive gross and rating of matched films. The rating may be null."""
    grosses_df = (
        catalogue.staged(REGIONAL_FILMS)
        .filter(F.col("gross_crores") > 0)
        .select(*FILM_KEY, "gross_crores")
    )
    ratings_df = (
        main_films(catalogue)
        .join(selections.ratings(catalogue), "tconst")
        .select(*FILM_KEY, "average_rating")
    )
    return match_films(grosses_df.distinct(), ratings_df.distinct())
