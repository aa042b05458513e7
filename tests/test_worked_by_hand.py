"""Check results on the edge-case tables against expected values derived manually from the rules."""

import pytest

from filmlake.cli import REPORTS, TABLE_JOBS
from filmlake.jobs.ingest import (
    infer_csv_schemas,
    load_credit_file,
    load_name_file_positional,
)
from filmlake.jobs.publishing import title_profiles
from tests.awkward_rows import DESK_NAME, NULL_MARKER
from tests.support import assert_same_rows

ADA = "Ada Vale"
BO = "Bo Rén, Jr."
CY = "Cy Moor"


def rows(text: str) -> list[tuple]:
    """Parse text into tuples of strings, splitting rows on semicolons and columns on whitespace."""
    return [tuple(row.split()) for row in text.split(";")]


def single_column_rows(*values) -> list[tuple]:
    return [(value,) for value in values]


# Maps each report or job name to (columns to compare, expected rows).
EXPECTED = {
    "perfect_ratings": ("tconst", rows("tt404; tt404; tt7")),
    "most_credited": (
        "nconst n_credits",
        [
            ("nm2", 4),
            ("nm1", 3),
            ("nm12", 2),
            ("nm13", 1),
            ("nm4", 1),
            ("nm404", 1),
            ("nm6", 1),
            ("nm7", 1),
        ],
    ),
    "earliest_people": (
        "nconst",
        rows("nm5; nm2; nm3; nm1; nm1; nm11; nm10; nm6; nm4; nm12"),
    ),
    "oldest_adult_titles": ("tconst", rows("tt2; tt4")),
    "top_director_lists": (
        "directors n_rows",
        [
            ("nm1,nm10, nm1,nm404", 2),
            *(
                (team, 1)
                for team in (None, " nm2", "nm10,nm4", "nm11", "nm3", "nm4,,\\N")
            ),
        ],
    ),
    "worst_series": ("tconst primary_title average_rating", [("tt3", DESK_NAME, 1.0)]),
    "best_popular_titles": (
        "primary_title average_rating",
        [(None, 10.0), ("Salt Road", 8.0), ("?!", None)],
    ),
    "catalogue_overlap": ("tconst", rows("tt1; tt1; tt2; tt2; tt10; tt10; tt8")),
    "title_cast": (
        "primary_name known_for_titles start_year runtime_minutes",
        [
            (None, None, 2006, None),
            (NULL_MARKER, "", 2006, None),
            (None, None, 2011, 25),
        ],
    ),
    "acclaimed_actors": (
        "nconst n_movies n_acclaimed average_rating best_tconst",
        [
            ("nm1", 1, 1, 8.0, "tt1"),
            ("nm2", 2, 2, 8.0, "tt1"),
            ("nm4", 1, 1, 8.0, "tt2"),
            ("nm12", 2, 1, 7.75, "tt2"),
        ],
    ),
    "namesake_titles": (
        "primary_name genre",
        [(ADA, "Drama"), (ADA, " Drama"), (CY, "Drama")],
    ),
    "namesake_ratings": (
        "primary_name nconsts n_titles average_rating",
        [(ADA, ["nm1", "nm2"], 2, 8.0), (CY, ["nm12", "nm13"], 1, 6.0)],
    ),
    "find_orphans": (
        "link_name missing_key n_rows",
        [
            (f"{child}_title", "tt404", 1)
            for child in ("crew", "rating", "credit", "known_for")
        ]
        + [(f"{child}_person", "nm404", 1) for child in ("credit", "director")],
    ),
    "credit_coverage": (
        "tconst in_titles in_crew n_credits n_people",
        [
            ("tt1", True, True, 5, 2),
            ("tt2", True, True, 3, 3),
            ("tt3", True, True, 2, 2),
            ("tt4", True, True, 0, 0),
        ]
        + [
            ("tt8", True, True, 1, 1),
            ("tt10", True, True, 1, 1),
            ("tt404", False, True, 1, 1),
        ]
        + [(title, True, False, 0, 0) for title in ("tt5", "tt6", "tt7")],
    ),
    "audit_primary_keys": (
        "table_name n_rows n_distinct n_null key_ok",
        [
            (table, n, n, 0, True)
            for table, n in (("people", 11), ("titles", 9), ("crew", 6), ("ratings", 9))
        ]
        + [
            ("roles", 11, 6, 0, False),
            ("regional_titles", 15, 10, 1, False),
            ("regional_performers", 8, 4, 1, False),
        ],
    ),
    "audit_composite_keys": (
        "table_name owner_key entry n_rows",
        [
            ("directs", "tt1", "nm1", 2),
            ("known_for", "nm1", "tt1", 2),
            ("professions", "nm2", "actor", 2),
        ]
        + [
            ("regional_directors", "Salt Road", ADA, 2),
            ("regional_cast", "Salt Road", "ravi", 3),
        ]
        + [
            ("regional_cast", "Salt Road", entry, 2) for entry in ("kesh", "Ravi", "56")
        ],
    ),
    "check_dependencies": (
        "determinant dependent n_groups n_violating",
        [
            (*pair, 7, 0)
            for crew in ("directors", "writers")
            for pair in (("tconst", crew), (crew, "tconst"))
        ]
        + [
            ("nconst", "characters", 8, 3),
            ("tconst", "primary_title", 9, 0),
            ("primary_title", "tconst", 6, 2),
        ]
        + [("primary_name", "nconst", 7, 4), ("title", "release_year", 11, 2)],
    ),
    "model_people": (
        "nconst birth_year death_year",
        [("nm4", 965, None), ("nm6", None, -5)]
        + [(f"nm{number}", 1998, None) for number in (1, 2, 3, 11)]
        + [(f"nm{number}", None, None) for number in (5, 7, 10, 12, 13)],
    ),
    "model_titles": (
        "tconst end_year runtime_minutes genre",
        [
            ("tt1", None, 90, "Drama"),
            ("tt2", 2003, 101, " Drama"),
            ("tt3", None, None, ""),
            ("tt4", None, 25, ""),
        ]
        + [
            ("tt5", None, None, ""),
            ("tt6", None, -7, "Drama"),
            ("tt7", None, 2**63 - 1, "drama"),
        ]
        + [("tt8", None, None, "Comedy"), ("tt10", None, 91, "Drama")],
    ),
    "model_ratings": ("tconst", rows("tt1; tt2; tt3; tt4; tt5; tt6; tt7; tt8; tt10")),
    "model_crew_lists": (
        "writers",
        single_column_rows("nm1", NULL_MARKER, "", "nm10,nm2,nm1", None, "nm12"),
    ),
    "model_title_characters": (
        "nconst tconst character_name",
        [
            ("nm2", "tt1", "Smith, John"),
            ("nm1", "tt1", 'Kèl "Ace"'),
            ("nm12", "tt10", ""),
        ]
        + [
            (*role, None)
            for role in rows(
                "nm1 tt1; nm2 tt2; nm12 tt2; nm4 tt2; nm7 tt3; nm13 tt8; nm6 tt404"
            )
        ],
    ),
    "model_regional_performers": (
        "height_cm job",
        [(height, "actor") for height in (170, 181, None, 0, 160)]
        + 3 * [(None, "actress")],
    ),
    "split_directors": (
        "director tconst",
        rows(
            "nm1 tt1; nm10 tt1; nm1 tt1; nm2 tt2; nm4 tt4; nm11 tt8; nm10 tt10; nm4 tt10"
        ),
    ),
    "split_writers": (
        "writer tconst",
        rows("nm1 tt1; nm10 tt4; nm2 tt4; nm1 tt4; nm12 tt10"),
    ),
    "split_known_for": (
        "nconst tconst",
        rows("nm1 tt1; nm1 tt2; nm1 tt1; nm2 tt2; nm2 tt404; nm4 tt3; nm6 tt1")
        + rows("nm10 tt10; nm10 tt4; nm11 tt5; nm12 tt6"),
    ),
    "split_professions": (
        "nconst profession",
        rows("nm1 director; nm1 writer; nm2 actor; nm2 actor; nm6 self; nm7 actress")
        + rows("nm10 writer; nm11 producer; nm12 actor; nm13 actor"),
    ),
    "split_regional_directors": (
        "director",
        single_column_rows(
            "Vale Ada",
            "B. Jr",
            "unknown",
            "A. Vale",
            "Cy Mooor",
            "...",
            "-",
            *4 * [ADA, "x"],
        ),
    ),
    "first_regional_genre": (
        "genre",
        single_column_rows(
            "action", "drama ", "unknown", "Unknown", "", "drama", *5 * ["x"]
        ),
    ),
    "genre_agreement": (
        "regional_genre main_genre n_pairs agrees",
        [
            (genre, main, 2, False)
            for genre in ("action", "drama ")
            for main in ("Drama", " Drama")
        ]
        + [("unknown", "Drama", 4, False), ("unknown", " Drama", 2, False)]
        + [("", "Drama", 2, False), ("x", "Comedy", 1, False)],
    ),
    "load_credit_file": (
        "status ordering job characters",
        2 * [("loaded", 1, NULL_MARKER, '["Narrator"]')]
        + [("loaded", None, None, '["A, B","C"]')]
        + [
            (status, None, None, None)
            for status in ("bad_quoting", "bad_number", "bad_number", "bad_field_count")
        ],
    ),
    "load_name_file_positional": (
        " ".join(f"string_field_{number}" for number in range(6)),
        [("nm20", " Di, Jr. ", NULL_MARKER, None, "a,b", '"')],
    ),
    "title_profiles": (
        "tconst directors writers cast_names",
        [
            ("tt1", [ADA, BO], [ADA], [ADA, ADA]),
            ("tt2", [ADA], [], [CY, ADA]),
            ("tt4", [], [BO, ADA, ADA], []),
        ]
        + [("tt8", ["..."], [], []), ("tt10", [BO], [CY], [CY])]
        + [(title, [], [], []) for title in ("tt3", "tt5", "tt6", "tt7")],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_output_matches_expected_rows(spark, awkward, name):
    other_jobs = {
        job.__name__: job
        for job in (title_profiles, load_credit_file, load_name_file_positional)
    }
    query = {**REPORTS, **TABLE_JOBS, **other_jobs}[name]
    columns, expected = EXPECTED[name]
    assert_same_rows(query(spark, awkward).select(columns.split()), expected)


def test_inferred_schemas_match_expected_fields(spark, awkward):
    actual = {
        (row.dataset, row.field_no): row[2:]
        for row in infer_csv_schemas(spark, awkward).collect()
    }
    expected = {
        ("title_basics", 3): ("n_me", "string", 5),
        ("title_basics", 5): ("isAdult", "bigint", 6),
        ("title_basics", 6): ("startYear", "string", 6),
        ("title_ratings", 2): ("averageRating", "string", 6),
        ("title_ratings", 3): ("numVotes", "bigint", 7),
        ("regional_films", 1): ("Year", "double", 3),
        ("regional_films", 7): ("Release_Date", "string", 3),
        ("regional_actors", 2): ("Height_in_cm_", "string", 0),
    }
    assert (
        len(actual) == 34 and {field: actual[field] for field in expected} == expected
    )
