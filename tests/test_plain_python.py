"""Results on the edge-case tables, against their rules applied row by row in plain Python."""

import calendar
import json
import math
from collections import Counter, defaultdict, namedtuple
from decimal import Decimal
from statistics import correlation, fmean

import pytest

from filmlake.cli import REPORTS, TABLE_JOBS
from filmlake.sources.datasets import MAIN_DATASETS, STAGED_DATASETS
from tests.awkward_rows import NULL_MARKER, TABLES
from tests.support import assert_same_rows

STAGED = {
    each.name: [*map(namedtuple("Row", each.columns)._make, TABLES[each.name])]
    for each in STAGED_DATASETS
}
PEOPLE = {row.nconst for row in STAGED["name_basics"]}
TITLES = {row.tconst: row for row in STAGED["title_basics"]}
RATINGS = {
    row.tconst: row for row in STAGED["title_ratings"] if row.average_rating is not None
}
FILMS = STAGED["regional_films"]

# For each report or job, the columns that are compared and the function that gives their rows.
RULES = {}


def register_rule(columns: str):
    def register(rows):
        RULES[rows.__name__] = columns.split(), rows
        return rows

    return register


def entries(packed: str | None) -> list[str]:
    return [entry.strip() for entry in (packed or "").split(",") if entry.strip()]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def find_matching_titles(title, year):
    films = TITLES.values() if None not in (title, year) else []
    return [
        row for row in films if (row.primary_title, row.start_year) == (title, year)
    ]


def iter_staged_columns(datasets):
    for dataset in datasets:
        for name in dataset.columns:
            yield dataset.name, name, [
                getattr(row, name) for row in STAGED[dataset.name]
            ]


@register_rule("table_name n_rows")
def staging_row_counts():
    return [(name, len(rows)) for name, rows in STAGED.items()]


@register_rule(
    "table_name column_name n_rows n_null n_marker n_empty n_zero n_placeholder"
)
def profile_missing_values():
    for table, name, values in iter_staged_columns(STAGED_DATASETS):
        n_placeholder = sum(map(values.count, ["None", "unknown", "MM"]))
        yield table, name, len(values), *map(
            values.count, [None, NULL_MARKER, "", 0]
        ), n_placeholder


@register_rule("table_name column_name n_rows n_distinct is_key")
def discover_staging_keys():
    for table, name, values in iter_staged_columns(MAIN_DATASETS):
        n_distinct = len(set(values) - {None})
        yield table, name, len(values), n_distinct, n_distinct == len(values)


@register_rule("genre decade n_titles n_votes average_rating weighted_rating")
def genre_decade_ratings():
    memberships = (
        ((genre, decade), RATINGS[title.tconst])
        for title in TITLES.values()
        if title.tconst in RATINGS
        for genre in set(entries(title.genres))
        for decade in (
            "all",
            (
                str(title.start_year // 10 * 10)
                if (title.start_year or 0) > 0
                else "unknown"
            ),
        )
    )
    for key, rows in group_by_key(memberships):
        ratings = [row.average_rating for row in rows]
        votes = [row.num_votes or 0 for row in rows]
        yield *key, len(rows), sum(votes), fmean(ratings), (
            fmean(ratings, votes) if sum(votes) else None
        )


@register_rule("crew_role nconst n_titles n_whole n_lost")
def whole_list_filter_loss():
    mentions = (
        ((role, person), packed == person)
        for crew in set(STAGED["title_crew"])
        if crew.tconst in TITLES
        for role, packed in (("director", crew.directors), ("writer", crew.writers))
        for person in PEOPLE.intersection(entries(packed))
    )
    return [
        (*key, len(whole), sum(whole), whole.count(False))
        for key, whole in group_by_key(mentions)
    ]


@register_rule("tconst nconst job characters")
def model_roles():
    credits = STAGED["title_principals"]
    return {
        (row.tconst, row.nconst, row.job, row.characters)
        for row in credits
        if row.nconst in PEOPLE
    }


@register_rule("tconst nconst job character_name")
def first_character():
    for title, person, job, characters in model_roles():
        try:
            items = json.loads(characters or "")
        except ValueError:
            items = None
        is_named = isinstance(items, list) and items and isinstance(items[0], str)
        yield title, person, None if job == NULL_MARKER else job, (
            items[0] if is_named else None
        )


@register_rule("title release_month release_day release_year gross_crores")
def model_regional_titles():
    films = {
        (
            row.title,
            row.release_month,
            row.release_day,
            row.release_year,
            row.gross_crores,
        )
        for row in FILMS
    }
    for title, month, day, year, gross in films:
        whole_day = None if day is None else math.floor(day + 0.5)
        yield title, month, whole_day, year, (
            None if gross is None else Decimal(str(gross))
        )


@register_rule("title director")
def model_regional_director_lists():
    return {(row.title, row.director) for row in FILMS}


@register_rule("title genre")
def model_regional_genre_lists():
    return {(row.title, row.genre) for row in FILMS if row.genre not in (None, "None")}


@register_rule("title cast_names")
def model_regional_cast_lists():
    return [
        (row.title, row.cast_names)
        for row in FILMS
        if row.cast_names not in (None, "unknown")
    ]


@register_rule("title cast_name")
def split_regional_cast():
    return [
        (title, name)
        for title, names in model_regional_cast_lists()
        for name in entries(names)
    ]


@register_rule("title release_month release_day release_year gross_crores")
def dated_grossers():
    for title, month, day, year, gross in model_regional_titles():
        if month not in (None, "None") and gross is not None:
            yield title, month, day, year, gross


@register_rule("month_no n_releases")
def releases_by_month():
    numbers = {month.name[:3]: month.value for month in calendar.Month}
    releases = {
        (row.title, row.release_year, numbers.get((row.release_month or "").upper(), 0))
        for row in FILMS
    }
    return Counter(number for *_, number in releases).items()


@register_rule("job n_performers n_measured average_height_cm")
def performer_heights():
    for job, table in (("actor", "regional_actors"), ("actress", "regional_actresses")):
        heights = [row.height_cm for row in STAGED[table] if row.height_cm is not None]
        yield job, len(STAGED[table]), len(heights), fmean(heights) if heights else None


@register_rule("title n_years first_year")
def regional_only_titles():
    listed = {None, *(row.primary_title for row in TITLES.values())}
    for title, years in group_by_key(
        (row.title, row.release_year) for row in FILMS if row.title not in listed
    ):
        known = set(years) - {None}
        yield title, len(known), min(known, default=None)


@register_rule("release_year n_films average_gross average_rating correlation")
def gross_rating_by_year():
    observations = {
        (
            film.release_year,
            (film.title, film.gross_crores, RATINGS[title.tconst].average_rating),
        )
        for film in FILMS
        for title in find_matching_titles(film.title, film.release_year)
        if (film.gross_crores or 0) > 0 and title.tconst in RATINGS
    }
    for year, rows in group_by_key(observations):
        _, grosses, ratings = zip(*rows)
        varies = len(set(grosses)) > 1 and len(set(ratings)) > 1
        yield year, len(rows), fmean(grosses), fmean(ratings), (
            correlation(grosses, ratings) if varies else None
        )


@pytest.mark.parametrize("name", RULES)
def test_result_follows_its_rule(spark, awkward, name):
    columns, rows = RULES[name]
    expected = list(rows())
    assert expected
    assert_same_rows(
        {**REPORTS, **TABLE_JOBS}[name](spark, awkward).select(columns), expected
    )
