"""Base selections from the main catalogue, used as inputs to reports.

They support both staged and stored tables. Each takes its filter as an argument and applies it
before deduplication, so the predicate is pushed down to the scan. Deduplicating by id leaves the
rows partitioned for the join on that id that usually follows. Rows that share an id are assumed
to be duplicates; the key audit run during a refresh checks this assumption.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.text import NULL_MARKER
from filmlake.operators.lists import explode_list
from filmlake.plans import main
from filmlake.plans.catalogue import Catalogue
from filmlake.sources.datasets import (
    NAME_BASICS,
    TITLE_CREW,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
)

# Maps each crew role to its list column.
CREW_ROLES = {"director": "directors", "writer": "writers"}

# Categories that identify acting credits.
ACTING_CATEGORIES = ("actor", "actress")


def titles(catalogue: Catalogue, condition: Column | None = None) -> DataFrame:
    """Return one modeled row per title."""
    return _filter_and_deduplicate("tconst", main.titles(catalogue), condition)


def people(catalogue: Catalogue, condition: Column | None = None) -> DataFrame:
    """Return one modeled row per person, including the comma-separated list columns."""
    return _filter_and_deduplicate("nconst", main.people_packed(catalogue), condition)


def ratings(catalogue: Catalogue, condition: Column | None = None) -> DataFrame:
    """Return one row per rated title id. May include orphan ids, so join the result to titles."""
    is_stored = catalogue.stores(main.ratings)
    return _filter_and_deduplicate(
        "tconst",
        main.ratings(catalogue) if is_stored else catalogue.staged(TITLE_RATINGS),
        condition,
    )


def rated_titles(
    catalogue: Catalogue,
    condition: Column | None = None,
    *,
    votes_above: int | None = None
) -> DataFrame:
    """Return titles that have a non-null rating, with their rating and vote count."""
    rating_filter = F.col("average_rating").isNotNull()
    if votes_above is not None:
        rating_filter &= F.col("num_votes") > votes_above
    return titles(catalogue, condition).join(
        ratings(catalogue, rating_filter), "tconst"
    )


def crew_lists(
    catalogue: Catalogue, *roles: str, of: DataFrame | None = None
) -> DataFrame:
    """Return one row per title and ``crew_role``, with the comma-separated ids in ``crew``.

    ``of`` specifies the titles to include, and its columns are preserved. Defaults to all known titles.
    """
    titles_df = titles(catalogue).select("tconst") if of is None else of
    crew_df = (
        main.crew_lists(catalogue)
        if catalogue.stores(main.crew_lists)
        else catalogue.staged(TITLE_CREW)
    )
    role_structs = (
        F.struct(F.lit(role).alias("crew_role"), F.col(CREW_ROLES[role]).alias("crew"))
        for role in roles
    )
    return titles_df.join(_filter_and_deduplicate("tconst", crew_df), "tconst").select(
        *titles_df.columns, F.inline(F.array(*role_structs))
    )


def crew_mentions(
    catalogue: Catalogue, *roles: str, of: DataFrame | None = None, once: bool = False
) -> DataFrame:
    """Explode :func:`crew_lists` into one row per ``nconst`` and ``position``. Person ids are not validated."""
    return main.explode_crew_list(
        crew_lists(catalogue, *roles, of=of),
        "crew",
        once=once,
        literal=catalogue.literal,
    )


def known_for_mentions(
    catalogue: Catalogue, of: DataFrame, *, once: bool = False
) -> DataFrame:
    """Explode the known-for lists in ``of`` into one row per ``tconst``. Title ids are not validated."""
    return explode_list(
        of,
        "known_for_titles",
        "tconst",
        missing=[NULL_MARKER],
        once=once,
        literal=catalogue.literal,
    )


def acting_credits(catalogue: Catalogue) -> DataFrame:
    """Return the staged acting credits, including duplicates."""
    return catalogue.staged(TITLE_PRINCIPALS).filter(
        F.col("category").isin(*ACTING_CATEGORIES)
    )


def staged_crew_ids(catalogue: Catalogue, *roles: str) -> DataFrame:
    """Return every ``nconst`` in the staged crew lists, as a cheap input for hot key detection."""
    crew_ids = F.concat_ws(",", *(CREW_ROLES[role] for role in roles))
    return main.explode_crew_list(
        catalogue.staged(TITLE_CREW).select("tconst", crew_ids.alias("crew")), "crew"
    )


def staged_known_for_ids(catalogue: Catalogue) -> DataFrame:
    """Return every ``tconst`` in the staged known-for lists, as a cheap input for hot key detection."""
    return known_for_mentions(catalogue, catalogue.staged(NAME_BASICS))


def _filter_and_deduplicate(
    key: str, df: DataFrame, condition: Column | None = None
) -> DataFrame:
    return (df if condition is None else df.filter(condition)).dropDuplicates([key])
