"""Table definitions for the regional catalogue.

This catalogue has no ids. Its child tables use the title alone as their foreign key, so remakes
share their directors, genres and cast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.dates import build_date, date_error_code
from filmlake.functions.numbers import MONEY_TYPE, nearest_whole
from filmlake.functions.text import first_entry, trim_whitespace
from filmlake.operators.lists import explode_list, union_tagged
from filmlake.plans.catalogue import Catalogue, table
from filmlake.sources.datasets import (
    REGIONAL_ACTORS,
    REGIONAL_ACTRESSES,
    REGIONAL_FILMS,
)

# Sentinel strings that the regional catalogue uses for missing values.
NONE = "None"
UNKNOWN = "unknown"

_DATE_PARTS = ("release_year", "release_month", "release_day")


@table(
    {"performer_name": "string", "height_cm": "bigint", "job": "string"},
    key=("performer_name",),
)
def regional_performers(catalogue: Catalogue) -> DataFrame:
    """Union the actor and actress datasets, tagging each row with its job."""
    datasets = {"actor": REGIONAL_ACTORS, "actress": REGIONAL_ACTRESSES}
    return union_tagged(
        {
            job: catalogue.staged(dataset).select("performer_name", "height_cm")
            for job, dataset in datasets.items()
        },
        "job",
    )


@table(
    {
        "title": "string",
        "release_month": "string",
        "release_day": "bigint",
        "release_year": "bigint",
        "gross_crores": MONEY_TYPE,
    },
    key=("title",),
)
def regional_titles_packed(catalogue: Catalogue) -> DataFrame:
    """Return distinct films with a decimal gross and separate year, month and day columns."""
    films_df = (
        catalogue.staged(REGIONAL_FILMS)
        .select(*regional_titles_packed.columns)
        .distinct()
    )
    return films_df.withColumns(
        {
            "release_day": nearest_whole(F.col("release_day")),
            "gross_crores": F.col("gross_crores").cast(MONEY_TYPE),
        }
    )


@table(
    {"title": "string", "director": "string"},
    key=("title", "director"),
    foreign_keys={"title": regional_titles_packed},
)
def regional_director_lists(catalogue: Catalogue) -> DataFrame:
    """Return the distinct delimited director lists of each title."""
    return catalogue.staged(REGIONAL_FILMS).select("title", "director").distinct()


@table(
    {"title": "string", "genre": "string"},
    key=("title", "genre"),
    foreign_keys={"title": regional_titles_packed},
)
def regional_genre_lists(catalogue: Catalogue) -> DataFrame:
    """Return the distinct delimited genre lists of each title that has any."""
    return (
        catalogue.staged(REGIONAL_FILMS)
        .filter(F.col("genre") != NONE)
        .select("title", "genre")
        .distinct()
    )


@table(
    {"title": "string", "cast_names": "string"},
    key=("title", "cast_names"),
    foreign_keys={"title": regional_titles_packed},
)
def regional_cast_lists(catalogue: Catalogue) -> DataFrame:
    """Return the delimited cast list of every film row that has one. Duplicates are retained."""
    return catalogue.staged(REGIONAL_FILMS).filter(F.col("cast_names") != UNKNOWN)


@table(
    {
        "title": "string",
        "release_year": "bigint",
        "release_date": "date",
        "gross_crores": MONEY_TYPE,
        "problem": "string",
    },
    key=("title",),
    unpacks=regional_titles_packed,
)
def regional_titles(catalogue: Catalogue) -> DataFrame:
    """Return each film with its release date, or an error code in ``problem``. A null gross defaults to 0."""
    return regional_titles_packed(catalogue).withColumns(
        {
            "release_date": build_date(*map(F.col, _DATE_PARTS)),
            "gross_crores": F.coalesce("gross_crores", F.lit(0).cast(MONEY_TYPE)),
            "problem": date_error_code(*map(F.col, _DATE_PARTS)),
        }
    )


@table({**regional_titles_packed.columns, "problem": "string"})
def regional_date_problems(catalogue: Catalogue) -> DataFrame:
    """Return films without a valid release date, keeping the date parts for correction at the source."""
    validated_df = regional_titles_packed(catalogue).withColumn(
        "problem", date_error_code(*map(F.col, _DATE_PARTS))
    )
    return validated_df.filter(F.col("problem").isNotNull())


@table(
    {"title": "string", "director": "string"},
    key=("title", "director"),
    foreign_keys={"title": regional_titles},
    unpacks=regional_director_lists,
)
def regional_directors(catalogue: Catalogue) -> DataFrame:
    """Explode each director list into one row per name."""
    return explode_list(
        regional_director_lists(catalogue),
        "director",
        "director",
        literal=catalogue.literal,
    )


@table(
    {"title": "string", "genre": "string"},
    key=("title",),
    foreign_keys={"title": regional_titles},
    unpacks=regional_genre_lists,
)
def regional_genres(catalogue: Catalogue) -> DataFrame:
    """Return the first genre of each genre list, comparable with the first genre of a main title."""
    known_genres_df = regional_genre_lists(catalogue).filter(F.col("genre") != UNKNOWN)
    return known_genres_df.withColumn(
        "genre", first_entry(trim_whitespace(F.col("genre")), ",/")
    )


@table(
    {"title": "string", "cast_name": "string"},
    key=("title", "cast_name"),
    foreign_keys={"title": regional_titles},
    unpacks=regional_cast_lists,
)
def regional_cast(catalogue: Catalogue) -> DataFrame:
    """Explode each cast list into one row per entry. Entries are name fragments, not full names."""
    return explode_list(
        regional_cast_lists(catalogue),
        "cast_names",
        "cast_name",
        literal=catalogue.literal,
    )


# Each layer depends only on earlier layers.
LAYERS = (
    (
        regional_performers,
        regional_titles_packed,
        regional_director_lists,
        regional_genre_lists,
        regional_cast_lists,
    ),
    (
        regional_titles,
        regional_date_problems,
        regional_directors,
        regional_genres,
        regional_cast,
    ),
)
TABLES = tuple(table_def for layer in LAYERS for table_def in layer)
NORMALIZED = (
    regional_performers,
    regional_titles,
    regional_directors,
    regional_genres,
    regional_cast,
)
