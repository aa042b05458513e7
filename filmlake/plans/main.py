"""Table definitions for the main catalogue.

The modeled layer casts the staged columns, removes duplicates and drops orphan rows. The normalized
layer explodes the list columns into link tables. Conflicting rows that share an id are retained so
that the key audit reports them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.numbers import parse_integer
from filmlake.functions.text import (
    NULL_MARKER,
    first_entry,
    first_json_string,
    null_if_in,
    trim_whitespace,
    strip_first_and_last_char,
)
from filmlake.operators.joins import (
    with_join_hint,
    drop_orphans,
    semi_join,
    distinct_lookup_join,
)
from filmlake.operators.lists import explode_list
from filmlake.plans.catalogue import Catalogue, table
from filmlake.sources.datasets import (
    NAME_BASICS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
)

_PERSON_COLUMNS = {
    "nconst": "string",
    "primary_name": "string",
    "birth_year": "bigint",
    "death_year": "bigint",
}


@table(
    {**_PERSON_COLUMNS, "primary_profession": "string", "known_for_titles": "string"},
    key=("nconst",),
)
def people_packed(catalogue: Catalogue) -> DataFrame:
    """Return deduplicated people with numeric years and both list columns still comma-separated."""
    typed_df = _parse_integer_columns(
        catalogue.staged(NAME_BASICS), "birth_year", "death_year"
    )
    return catalogue.placed(typed_df, "nconst").distinct()


@table(_PERSON_COLUMNS, key=("nconst",))
def people(catalogue: Catalogue) -> DataFrame:
    """Return deduplicated people without the list columns."""
    return _select_person_columns(catalogue, *_PERSON_COLUMNS)


@table(
    {
        "tconst": "string",
        "title_type": "string",
        "primary_title": "string",
        "start_year": "bigint",
        "end_year": "bigint",
        "runtime_minutes": "bigint",
        "genres": "string",
        "genre": "string",
    },
    key=("tconst",),
)
def titles(catalogue: Catalogue) -> DataFrame:
    """Return deduplicated titles with numeric years and runtime. ``genre`` is the first genre, or empty."""
    typed_df = _parse_integer_columns(
        catalogue.staged(TITLE_BASICS), "end_year", "runtime_minutes"
    )
    genre = F.coalesce(first_entry(F.col("genres")), F.lit(""))
    return catalogue.placed(
        typed_df.withColumn("genre", genre).select(*titles.columns), "tconst"
    ).distinct()


@table(TITLE_RATINGS.columns, key=("tconst",), foreign_keys={"tconst": titles})
def ratings(catalogue: Catalogue) -> DataFrame:
    """Return the deduplicated ratings of known titles."""
    return _filter_known_titles(catalogue.staged(TITLE_RATINGS), catalogue)


@table(TITLE_CREW.columns, key=("tconst",), foreign_keys={"tconst": titles})
def crew_lists(catalogue: Catalogue) -> DataFrame:
    """Return the comma-separated directors and writers of each known title."""
    return _filter_known_titles(catalogue.staged(TITLE_CREW), catalogue)


@table(
    {"tconst": "string", "directors": "string"},
    key=("tconst",),
    foreign_keys={"tconst": titles},
)
def director_lists(catalogue: Catalogue) -> DataFrame:
    """Return the comma-separated directors of each known title."""
    return _select_crew_list(catalogue, "directors")


@table(
    {"tconst": "string", "writers": "string"},
    key=("tconst",),
    foreign_keys={"tconst": titles},
)
def writer_lists(catalogue: Catalogue) -> DataFrame:
    """Return the comma-separated writers of each known title."""
    return _select_crew_list(catalogue, "writers")


@table(
    {"tconst": "string", "nconst": "string", "job": "string", "characters": "string"},
    foreign_keys={"nconst": people},
)
def roles_packed(catalogue: Catalogue) -> DataFrame:
    """Return the distinct roles of known people, with characters as raw JSON. Title ids are not validated."""
    staged_df = catalogue.staged(TITLE_PRINCIPALS).select(*roles_packed.columns)
    if catalogue.n_buckets:
        return catalogue.placed(
            drop_orphans(staged_df, people(catalogue), "nconst"), "tconst"
        ).distinct()
    return distinct_lookup_join(
        staged_df, people(catalogue).select("nconst").distinct(), "nconst", "left_semi"
    )


@table(
    {"director": "string", "tconst": "string"},
    key=("director", "tconst"),
    foreign_keys={"director": people, "tconst": titles},
    unpacks=director_lists,
)
def directs(catalogue: Catalogue) -> DataFrame:
    """Return one row per directing credit of a known person on a known title."""
    return _explode_known_crew(
        catalogue, director_lists(catalogue), "directors", "director"
    )


@table(
    {"writer": "string", "tconst": "string"},
    key=("writer", "tconst"),
    foreign_keys={"writer": people, "tconst": titles},
    unpacks=writer_lists,
)
def writes(catalogue: Catalogue) -> DataFrame:
    """Return one row per writing credit of a known person on a known title."""
    return _explode_known_crew(catalogue, writer_lists(catalogue), "writers", "writer")


@table(
    {"nconst": "string", "tconst": "string"},
    key=("nconst", "tconst"),
    foreign_keys={"nconst": people, "tconst": titles},
    unpacks=people_packed,
)
def known_for(catalogue: Catalogue) -> DataFrame:
    """Return one row per title that a person is known for, including titles missing from the catalogue."""
    return _explode_person_list(catalogue, "known_for_titles", "tconst")


@table(
    {"nconst": "string", "profession": "string"},
    key=("nconst", "profession"),
    foreign_keys={"nconst": people},
    unpacks=people_packed,
)
def professions(catalogue: Catalogue) -> DataFrame:
    """Return one row per listed profession of a person."""
    return _explode_person_list(catalogue, "primary_profession", "profession")


@table(
    {
        "tconst": "string",
        "nconst": "string",
        "job": "string",
        "character_name": "string",
    },
    key=("tconst", "nconst", "character_name"),
    foreign_keys={"nconst": people, "tconst": titles},
    unpacks=roles_packed,
)
def roles(catalogue: Catalogue) -> DataFrame:
    """Return each role with only its first character name."""
    characters = F.col("characters")
    if catalogue.literal:
        character_name = strip_first_and_last_char(
            first_entry(strip_first_and_last_char(trim_whitespace(characters)))
        )
        parsed_columns = {
            "character_name": F.when(characters == NULL_MARKER, characters).otherwise(
                character_name
            )
        }
    else:
        parsed_columns = {
            "job": null_if_in(F.col("job"), NULL_MARKER),
            "character_name": first_json_string(characters),
        }
    return roles_packed(catalogue).withColumns(parsed_columns)


@table(
    {"nconst": "string", "tconst": "string", "character_name": "string"},
    key=("nconst", "tconst", "character_name"),
    foreign_keys={"tconst": titles},
)
def title_characters(catalogue: Catalogue) -> DataFrame:
    """Return the distinct combinations of person, title and character name."""
    return roles(catalogue).select(*title_characters.columns).distinct()


# Each layer depends only on earlier layers.
LAYERS = (
    (people_packed, titles),
    (
        people,
        ratings,
        crew_lists,
        director_lists,
        writer_lists,
        roles_packed,
        known_for,
        professions,
    ),
    (directs, writes, roles, title_characters),
)
TABLES = tuple(table_def for layer in LAYERS for table_def in layer)
NORMALIZED_TABLES = (
    people,
    titles,
    ratings,
    directs,
    writes,
    known_for,
    professions,
    roles,
    title_characters,
)


def explode_crew_list(
    df: DataFrame, column: str, *, once: bool = False, literal: bool = False
) -> DataFrame:
    """Explode a crew list into one row per ``nconst`` and ``position``. Person ids are not validated."""
    if literal:
        return df.withColumn("position", F.lit(0)).withColumnRenamed(column, "nconst")
    return explode_list(
        df, column, "nconst", missing=[NULL_MARKER], once=once, position="position"
    )


def _parse_integer_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {name: parse_integer(F.col(name), padded=True) for name in columns}
    )


def _filter_known_titles(staged_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    distinct_df = catalogue.placed(staged_df, "tconst").distinct()
    return distinct_df.join(
        with_join_hint(titles(catalogue).select("tconst").distinct()),
        "tconst",
        "left_semi",
    )


def _select_person_columns(catalogue: Catalogue, *columns: str) -> DataFrame:
    # Deduplicating on only these columns lets Spark prune the other staged columns from the scan.
    df = people_packed(catalogue).select(*columns)
    return df if catalogue.stores(people_packed) else df.distinct()


def _select_crew_list(catalogue: Catalogue, column: str) -> DataFrame:
    if catalogue.stores(crew_lists):
        return crew_lists(catalogue).select("tconst", column).distinct()
    return _filter_known_titles(
        catalogue.staged(TITLE_CREW).select("tconst", column), catalogue
    )


def _explode_known_crew(
    catalogue: Catalogue, crew_df: DataFrame, column: str, role: str
) -> DataFrame:
    credits_df = explode_crew_list(crew_df, column, literal=catalogue.literal).select(
        "nconst", "tconst"
    )
    if catalogue.n_buckets:
        return drop_orphans(credits_df, people(catalogue), "nconst").toDF(
            role, "tconst"
        )
    staged_ids_df = explode_crew_list(catalogue.staged(TITLE_CREW), column)
    return semi_join(
        credits_df, people(catalogue), "nconst", keys_like=staged_ids_df
    ).toDF(role, "tconst")


def _explode_person_list(
    catalogue: Catalogue, column: str, output_column: str
) -> DataFrame:
    people_df = _select_person_columns(catalogue, "nconst", column)
    return explode_list(
        people_df,
        column,
        output_column,
        missing=[NULL_MARKER],
        literal=catalogue.literal,
    )
