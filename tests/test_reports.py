"""Test reports against hand-computed results, covering lookups, options and sort order."""

from dataclasses import replace

import pytest

from filmlake.plans import main, regional
from filmlake.plans.catalogue import open_catalogue
from filmlake.reports import cast, comparison, crew, genres, known_for, linking, ratings
from filmlake.reports import regional as regional_reports
from tests.support import assert_same_rows, sort_rows, collect_sorted, write_inputs


def test_genre_ratings_groups_by_first_genre_or_all_genres(spark, awkward):
    expected_first = [
        (" Drama", 8.0),
        ("Drama", (8.0 + 6.0 + 7.5) / 3),
        ("drama", 10.0),
    ]
    expected_all = [
        ("Comedy", 8.0),
        ("Crime", 8.0),
        ("Drama", (8.0 + 8.0 + 6.0 + 7.5) / 4),
        ("drama", 10.0),
    ]
    assert_same_rows(genres.genre_ratings(spark, awkward), expected_first)
    assert_same_rows(
        genres.genre_ratings(spark, awkward, all_genres=True), expected_all
    )


def test_duplicate_id_counts_as_two_credits(spark, awkward, any_size):
    directors_df = crew.prolific_directors(spark, awkward, above=1, k=2)
    assert [(row.nconst, row.n_credits) for row in directors_df.collect()] == [
        ("nm1", 2),
        ("nm10", 2),
    ]
    creators_df = crew.prolific_creators(spark, awkward, above=2)
    assert [(row.nconst, row.n_credits) for row in creators_df.collect()] == [
        ("nm1", 4),
        ("nm10", 3),
    ]


def test_directors_born_in_respects_require_credit(spark, awkward):
    def get_director_ids(**options):
        return {
            row.nconst
            for row in crew.directors_born_in(spark, awkward, **options).collect()
        }

    assert get_director_ids() == {"nm1", "nm2", "nm11"}
    assert get_director_ids(require_credit=False) == {"nm1", "nm2", "nm3", "nm11"}


@pytest.mark.parametrize(
    ("cast_below", "people"),
    [(2, set()), (3, {"nm1", "nm2"}), (4, {"nm1", "nm2", "nm6"})],
)
def test_cast_size_counts_every_entry(spark, awkward, cast_below, people):
    hits_df = known_for.small_cast_hits(
        spark, awkward, votes_above=1_000_000, cast_below=cast_below
    )
    assert {row.nconst for row in hits_df.collect()} == people


def test_person_summary_requires_unique_name(spark, awkward, any_size):
    name = "Bo Re\u0301n, Jr."
    assert_same_rows(
        known_for.person_summary(spark, awkward, name=name),
        [("nm10", name, 2, 91, 6.8)],
    )
    assert collect_sorted(known_for.person_summary(spark, awkward, name="Nobody")) == [
        (None,) * 5
    ]
    with pytest.raises(LookupError, match="several people"):
        known_for.person_summary(spark, awkward, name="Ada Vale")


def test_lookups_by_name_and_id(spark, awkward, any_size):
    assert collect_sorted(known_for.find_people(spark, awkward, name="Ada Vale")) == [
        ("nm1",),
        ("nm2",),
    ]
    filmographies_df = known_for.filmographies(spark, awkward, name="Ada Vale").select(
        "nconst", "tconst"
    )
    assert collect_sorted(filmographies_df) == [
        ("nm1", "tt1"),
        ("nm1", "tt1"),
        ("nm1", "tt2"),
        ("nm2", "tt2"),
    ]
    ids = ["nm1", "nm2", "nm12"]
    titles_df = known_for.titles_of_people(spark, awkward, ids=ids)
    assert [row.tconst for row in titles_df.collect()] == ["tt6", "tt1", "tt2"]
    assert_same_rows(
        known_for.rating_of_people(spark, awkward, ids=ids), [((8.0 + 8.0 + 6.0) / 3,)]
    )
    assert collect_sorted(known_for.rating_of_people(spark, awkward, ids=[])) == [
        (None,)
    ]


def test_oldest_title_cast_skips_many_titles_without_credits(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        title_basics=[
            {"tconst": f"tt{year}", "start_year": year} for year in range(1, 500)
        ],
        title_principals=[
            {"tconst": f"tt{year}", "ordering": 1, "nconst": "nm1"}
            for year in (7, 450, 460)
        ],
        name_basics=[{"nconst": "nm1"}],
    )
    assert [
        row.start_year
        for row in cast.oldest_title_cast(spark, input_dir, k=2).collect()
    ] == [7, 450]


def test_fuzzy_catalogue_matching(spark, awkward):
    matches = {
        row[:2]: row[2:]
        for row in collect_sorted(linking.match_catalogues_fuzzy(spark, awkward))
    }
    assert {film: match for film, match in matches.items() if match[0]} == {
        ("Salt Road", 2001): ("tt1", 0, 0),
        ("SALT-ROADS", 2002): ("tt1", 1, 1),
        ("Night Ferry", 1999): ("tt10", 0, 0),
        ("night ferri", 2000): ("tt10", 1, 1),
        ("\U0002000c\u30ab", 1): ("tt7", 1, 1),
    }
    assert (
        matches["?!", 1999]
        == matches["Nihgt Ferry", 1999]
        == matches["Night Ferry", 1997]
        == (None, None, None)
    )


def test_director_name_agreement_classifies_matches(spark, awkward):
    agreement = {
        row[1:3]: row[3]
        for row in collect_sorted(comparison.director_name_agreement(spark, awkward))
    }
    assert agreement["Ada Vale", "Ada Vale"] == "exact"
    assert agreement["Vale Ada", "Ada Vale"] == "normalized"
    assert agreement["B. Jr", "Bo Re\u0301n, Jr."] == "initials"
    assert agreement["B. Jr", "Ada Vale"] == "different"


def test_shared_films_are_counted_once_or_per_director_pair(spark, awkward):
    assert collect_sorted(comparison.shared_films_by_year(spark, awkward)) == [
        (1999, 2),
        (2001, 1),
    ]
    assert collect_sorted(
        comparison.shared_films_by_year(spark, awkward, count_pairs=True)
    ) == [(1999, 6), (2001, 40)]


def test_performers_match_on_all_name_tokens(spark, awkward):
    assert collect_sorted(
        regional_reports.regional_performer_films(spark, awkward)
    ) == [
        (" ", "actor", 160, 0, None, None),
        ("Mina Rao", "actress", None, 1, 2002, 2002),
        ("RAVI\u00a0KESH ", "actor", None, 2, 2001, 2001),
        ("Ravi Kesh", "actor", 181, 2, 2001, 2001),
        ("Ravi Kesh", "actress", None, 2, 2001, 2001),
    ]


def test_literal_mode_parses_values_without_cleaning(spark, awkward):
    literal_catalogue = replace(open_catalogue(spark, awkward), literal=True)
    assert collect_sorted(main.directs(literal_catalogue)) == [("nm11", "tt8")]
    assert collect_sorted(
        crew.prolific_creators(spark, literal_catalogue, above=0).select("nconst")
    ) == [("nm1",), ("nm11",), ("nm12",)]
    assert {("nm1", " tt1"), ("nm3", "\\N"), ("nm7", "")} < set(
        collect_sorted(main.known_for(literal_catalogue))
    )
    roles = collect_sorted(
        main.roles(literal_catalogue).select("job", "character_name")
    )
    assert {("\\N", "Smit"), ("\\N", "\\N"), ("", "")} < set(roles)
    assert ("Salt Road", "\u00a0B. Jr") in collect_sorted(
        regional.regional_directors(literal_catalogue)
    )
    assert ("Salt Road", "") in collect_sorted(
        regional.regional_cast(literal_catalogue)
    )


@pytest.mark.parametrize(
    ("report", "sort_key"),
    [
        (genres.genre_ratings, lambda row: (-row.average_rating,)),
        (crew.prolific_creators, lambda row: (-row.n_credits,)),
        (ratings.runtime_by_rating, lambda row: (-row.rating,)),
        (known_for.filmographies, lambda row: (row.nconst, row.start_year)),
        (comparison.gross_vs_rating, lambda row: (row.average_rating,)),
        (comparison.shared_films_by_year, lambda row: (row.release_year,)),
    ],
)
def test_ordered_reports_return_sorted_rows(spark, sample, report, sort_key):
    keys = [sort_key(row) for row in report(spark, sample).collect()]
    assert keys == sort_rows(keys)
