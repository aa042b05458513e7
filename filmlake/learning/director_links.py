"""Record linkage between regional director names and people in the main catalogue.

Films present in both catalogues provide pairs of spellings for the same director. These pairs
resolve the names credited on those films and are used to estimate the confidence of each match
rule for all other names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import NULL_MARKER, name_words, plain_form
from filmlake.operators.integrity import count_by
from filmlake.operators.joins import (
    with_join_hint,
    semi_join,
    lookup_join,
    materialize_with_stats,
)
from filmlake.operators.matching import best_within_one_edit
from filmlake.operators.skew import with_scaled_shuffle_partitions
from filmlake.plans import selections, shared
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.plans.regional import UNKNOWN
from filmlake.plans.shared import FILM_KEY
from filmlake.storage.scratch import Scratch, materialize

NAME = "regional_director"
INITIAL = "initial"
TYPO = "one_edit"
ALIAS = "alias"

# Candidate features: the spelling convention that matched, whether the match is unique under it,
# and whether the person has directing credits. Confidence is estimated per combination.
_EVIDENCE_COLUMNS = ("convention", "unique", "directs")
# Approximate number of match keys per name. Only used to size shuffle partitions.
_KEYS_PER_NAME = 4


def link_directors_learned(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per regional director name with the best-matching person, or nulls if unmatched.

    ``convention`` is the match rule, ``n_shared_films`` is the number of shared films confirming the
    link, and ``confidence`` is the estimated probability that it is correct. Dissimilar names are linked
    as an ``alias`` if they co-occur on at least two films and on most of the regional name's shared films.
    """
    catalogue = open_catalogue(spark, source)
    with Scratch(spark, "director_links") as scratch:
        names, cooccurrences, candidates = _prepare_linkage_inputs(catalogue, scratch)
        # Safe to broadcast: at most four rows per convention, regardless of catalogue size.
        confidence_lookup = F.broadcast(
            _estimate_confidence(candidates, cooccurrences).select(
                *_EVIDENCE_COLUMNS, "confidence"
            )
        )
        spelling_matches = candidates.join(
            confidence_lookup, list(_EVIDENCE_COLUMNS), "left"
        ).select(
            NAME,
            _link_struct(
                F.lit(0),
                F.coalesce("confidence", _smoothed_success_rate(F.lit(0), F.lit(0))),
            ),
        )
        best_matches = (
            _filter_confirmed_matches(cooccurrences)
            .unionByName(spelling_matches)
            .groupBy(NAME)
            .agg(F.max("link").alias("link"))
        )
        links = names.join(best_matches, NAME, "left").select(
            NAME,
            "link.nconst",
            "link.primary_name",
            "link.convention",
            "link.n_shared_films",
            "link.confidence",
        )
        return materialize(links, "director_links")


def director_spelling_conventions(spark: SparkSession, source: Source) -> DataFrame:
    """Return how often shared films confirm each candidate type, as learned by :func:`link_directors_learned`."""
    with Scratch(spark, "director_links") as scratch:
        _, cooccurrences, candidates = _prepare_linkage_inputs(
            open_catalogue(spark, source), scratch
        )
        return materialize(
            _estimate_confidence(candidates, cooccurrences), "spelling_conventions"
        )


def _build_match_keys(
    name: Column, words: Column, *, regional: bool
) -> dict[str, Column]:
    """Build a match key per convention, strictest first. Names match under a convention if their keys are equal."""
    first_word = F.get(words, 0)
    last_word = F.try_element_at(words, F.lit(-1))
    can_match_initial = F.size(words) > 1
    if regional:
        can_match_initial &= F.length(first_word) == 1
    return {
        "exact": name,
        "case_or_punctuation": F.nullif(F.array_join(words, " "), F.lit("")),
        "word_order": F.when(F.size(words) > 1, F.array_join(F.sort_array(words), " ")),
        INITIAL: F.when(
            can_match_initial, F.concat_ws(" ", F.left(first_word, F.lit(1)), last_word)
        ),
    }


def _with_match_keys(rows: DataFrame, name: str, *, regional: bool) -> DataFrame:
    match_keys = _build_match_keys(F.col(name), F.col("words"), regional=regional)
    key_structs = (
        F.struct(
            F.lit(rank).alias("strictness"),
            F.lit(convention).alias("convention"),
            key.alias("key"),
        )
        for rank, (convention, key) in enumerate(match_keys.items())
    )
    keyed_df = rows.withColumn("words", name_words(F.col(name))).select(
        *rows.columns, F.inline(F.array(*key_structs))
    )
    return keyed_df.filter(F.col("key").isNotNull())


def _prepare_linkage_inputs(
    catalogue: Catalogue, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    regional_credits = shared.film_directors(catalogue).filter(F.col(NAME) != UNKNOWN)
    names = materialize_with_stats(regional_credits.select(NAME).distinct(), scratch)
    return (
        names,
        _count_cooccurrences(catalogue, regional_credits, scratch),
        _generate_candidates(catalogue, names, scratch),
    )


def _count_cooccurrences(
    catalogue: Catalogue, regional_credits: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count shared films per (regional name, main director) pair, along with the total for each regional name.

    Films whose title and year match multiple main titles are ambiguous and are excluded.
    """
    main_credits = shared.main_directors(
        catalogue, of=shared.unambiguous_films(catalogue)
    )
    directors = main_credits.select(
        *FILM_KEY, "nconst", F.col("main_director").alias("primary_name")
    ).distinct()
    pairs = scratch.save(shared.match_films(regional_credits, directors))
    film_counts = count_by(pairs.select(NAME, *FILM_KEY).distinct(), NAME, "of_films")
    return lookup_join(
        count_by(pairs, [NAME, "nconst", "primary_name"], "n_films"),
        film_counts,
        NAME,
        keys_like=pairs,
    )


def _generate_candidates(
    catalogue: Catalogue, names: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the matching person with the most directing credits for each name and convention.

    People are aggregated to one per match key before the join, so common names do not cause join fan-out.
    """
    credit_counts = count_by(
        selections.crew_mentions(catalogue, "director"), "nconst", "n_credits"
    )
    named_people = selections.people(
        catalogue, F.col("primary_name") != NULL_MARKER
    ).join(credit_counts, "nconst", "left")
    sort_key = F.struct(
        (-F.coalesce("n_credits", F.lit(0))).alias("rank"), "nconst", "primary_name"
    )
    people = scratch.save(named_people.select("primary_name", sort_key.alias("person")))

    join_keys = ["strictness", "convention", "key"]
    keyed_names = _with_match_keys(names, NAME, regional=True)
    blocks = semi_join(
        _with_match_keys(people, "primary_name", regional=False), keyed_names, join_keys
    ).groupBy(*join_keys)
    best_per_key = blocks.agg(
        F.min("person").alias("person"), (F.count("*") == 1).alias("unique")
    )
    strictest_match = F.min(F.struct("strictness", "convention", "unique")).alias("fit")
    key_matches = (
        keyed_names.join(best_per_key, join_keys)
        .groupBy(NAME, "person")
        .agg(strictest_match)
        .select(NAME, "person", "fit.convention", "fit.unique")
    )
    key_matches = scratch.save(
        with_scaled_shuffle_partitions(key_matches, growth=_KEYS_PER_NAME)
    )
    unmatched_names = names.join(
        with_join_hint(key_matches), NAME, "left_anti"
    ).withColumn("form", plain_form(F.col(NAME)))
    fuzzy_matches = best_within_one_edit(
        unmatched_names,
        people.withColumn("form", plain_form(F.col("primary_name"))),
        "form",
        "person",
    ).withColumns({"convention": F.lit(TYPO), "unique": F.lit(False)})
    candidates = key_matches.unionByName(
        scratch.save(
            with_scaled_shuffle_partitions(fuzzy_matches, growth=_KEYS_PER_NAME)
        )
    )
    is_director = F.col("person.rank") < 0
    return candidates.select(
        NAME,
        "person.nconst",
        "person.primary_name",
        "convention",
        "unique",
        is_director.alias("directs"),
    )


def _estimate_confidence(candidates: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    verifiable_candidates = candidates.join(
        cooccurrences.select(NAME).distinct(), NAME, "left_semi"
    )
    labelled_candidates = verifiable_candidates.join(
        cooccurrences.select(NAME, "nconst", "n_films"), [NAME, "nconst"], "left"
    )
    counts = labelled_candidates.groupBy(*_EVIDENCE_COLUMNS).agg(
        F.count("*").alias("n_tested"), F.count("n_films").alias("n_confirmed")
    )
    return counts.withColumn(
        "confidence", _smoothed_success_rate(F.col("n_confirmed"), F.col("n_tested"))
    )


def _filter_confirmed_matches(cooccurrences: DataFrame) -> DataFrame:
    """Return scored links for pairs that have similar spellings or co-occur often enough to be aliases."""
    regional_name = F.col(NAME)
    main_name = F.col("primary_name")
    n_films = F.col("n_films")
    regional_keys = _build_match_keys(regional_name, F.col("words"), regional=True)
    main_keys = _build_match_keys(main_name, F.col("main_words"), regional=False)
    within_one_edit = (
        F.levenshtein(plain_form(regional_name), plain_form(main_name), 1) >= 0
    ) & (F.size("words") > 0)
    convention = F.coalesce(
        *(
            F.when(regional_keys[rule] == main_keys[rule], rule)
            for rule in regional_keys
        ),
        F.when(within_one_edit, TYPO),
        F.when((n_films >= 2) & (2 * n_films > F.col("of_films")), ALIAS),
    )
    matches = (
        cooccurrences.withColumns(
            {"words": name_words(regional_name), "main_words": name_words(main_name)}
        )
        .withColumn("convention", convention)
        .filter(F.col("convention").isNotNull())
    )
    # An initial or typo match counts as one additional co-occurrence.
    convention = F.col("convention")
    total_films = F.col("of_films")
    confidence = F.when(
        convention == ALIAS, _smoothed_success_rate(n_films, total_films)
    )
    confidence = confidence.when(
        convention.isin(INITIAL, TYPO),
        _smoothed_success_rate(n_films + 1, total_films + 1),
    )
    return matches.select(NAME, _link_struct(n_films, confidence.otherwise(1.0)))


def _link_struct(n_shared_films: Column, confidence: Column) -> Column:
    """Build a sortable link struct so that ``max`` picks the best. Film-confirmed spelling matches rank highest."""
    is_confirmed = ((n_shared_films > 0) & (F.col("convention") != ALIAS)).alias(
        "is_confirmed"
    )
    film_count = n_shared_films.cast("bigint").alias("n_shared_films")
    sort_fields = [is_confirmed, confidence.alias("confidence"), film_count]
    return F.struct(*sort_fields, "nconst", "primary_name", "convention").alias("link")


def _smoothed_success_rate(successes: Column, trials: Column) -> Column:
    """Return the Laplace-smoothed success rate, which is 0.5 with no trials and shrinks towards 0.5 with few."""
    return (successes + 1) / (trials + 2)
