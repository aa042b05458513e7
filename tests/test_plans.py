"""Check the reports' physical plans for scalability regressions."""

import re

import pytest

from filmlake.cli import REPORTS
from filmlake.reports import crew, genres, ratings
from tests.support import get_physical_plan

LOOKUP_REPORTS = {
    "person_summary",
    "find_people",
    "titles_of_people",
    "rating_of_people",
}
LAZY_REPORTS = [
    name
    for name, report in REPORTS.items()
    if report.__module__.split(".")[1] in ("reports", "audits")
    and name not in LOOKUP_REPORTS
]


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_large_inputs_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, awkward, as_if_large, name
):
    assert not re.findall(
        "Broadcast|Cartesian|Python|Pandas",
        get_physical_plan(REPORTS[name](spark, awkward)),
    )


def test_genre_ratings_prunes_columns_and_shuffles_each_table_once(
    spark, sample, as_if_large
):
    plan = get_physical_plan(genres.genre_ratings(spark, sample))
    assert scanned_columns(plan) == [{"tconst", "genres"}, {"tconst", "average_rating"}]
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan) == [
        "tconst",
        "tconst",
        "genre",
    ]


def test_best_movies_pushes_down_filters_and_avoids_global_sort(
    spark, sample, as_if_large
):
    plan = get_physical_plan(ratings.best_movies(spark, sample))
    assert "EqualTo(title_type,movie)" in plan and "GreaterThan(num_votes,100)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_directors_born_in_prunes_writers_column(spark, sample, as_if_large):
    assert {"tconst", "directors"} in scanned_columns(
        get_physical_plan(crew.directors_born_in(spark, sample))
    )


def test_best_movies_per_genre_uses_partial_window_group_limit(
    spark, sample, as_if_large
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(genres.best_movies_per_genre(spark, sample)),
    )
