"""Test the fitted models against an independent solver and on held-out data."""

import logging
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.learning import rating_model
from filmlake.learning.director_links import (
    director_spelling_conventions,
    link_directors_learned,
)
from filmlake.learning.gross_model import fit_gross_model
from filmlake.learning.rating_model import predict_title_rating, rating_model_error
from filmlake.plans.catalogue import open_catalogue
from filmlake.plans.model_sql import WITH_MODEL
from filmlake.reports.comparison_sql import DIRECTOR_NAME_AGREEMENT, WITH_OBSERVATIONS
from filmlake.sources.datasets import REGIONAL_FILMS, TITLE_RATINGS
from tests.support import assert_same_rows, collect_sorted, run_sql, write_inputs


def catalogue_with_column(spark, input_dir, dataset, column, sql_expr):
    """Open the catalogue in `input_dir` with one staged column replaced by a SQL expression."""
    catalogue = open_catalogue(spark, input_dir)
    return catalogue.with_staged(
        dataset, catalogue.staged(dataset).withColumn(column, F.expr(sql_expr))
    )


def test_gross_model_matches_numpy(spark, sample):
    query = f"{WITH_OBSERVATIONS} SELECT gross, 1, rating, release_year - 2000 FROM observations"
    points = np.array(run_sql(sample, query)[1])
    coefficients, (residual,), *_ = np.linalg.lstsq(points[:, 1:], points[:, 0])
    r_squared = 1 - residual / (points[:, 0].var() * len(points))
    assert_same_rows(
        fit_gross_model(spark, sample), [(len(points), *coefficients, r_squared)]
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            [(6.1, 2001, 1.0), (6.2, 2002, 5.0), (6.4, 2004, 2.0)],
            (3, None, None, None, None),
        ),
        (
            [(6.1, 2001, 1.0), (6.1, 2002, 5.0), (6.1, 2007, 2.0)],
            (3, None, None, None, None),
        ),
        (
            [(6.1, 2001, 0.3), (7.0, 2002, 0.3), (6.4, 2009, 0.3)],
            (3, 0.3, 0.0, 0.0, None),
        ),
    ],
    ids=["collinear", "one_rating", "one_gross"],
)
def test_gross_model_handles_degenerate_inputs(spark, tmp_path, points, expected):
    input_dir = write_inputs(
        tmp_path,
        regional_films=[
            {"title": "Same", "release_year": year, "gross_crores": gross}
            for _, year, gross in points
        ],
        title_basics=[
            {"tconst": f"tt{year}", "primary_title": "Same", "start_year": year}
            for _, year, _ in points
        ],
        title_ratings=[(f"tt{year}", rating, 10) for rating, year, _ in points],
    )
    assert_same_rows(fit_gross_model(spark, input_dir), [expected])


def test_rating_model_beats_mean_baseline_without_label_leakage(spark, sample, caplog):
    query = f"{WITH_MODEL} SELECT tconst, average_rating FROM ratings WHERE average_rating IS NOT NULL"
    ratings = dict(run_sql(sample, query)[1])
    held_out = {title: rating for title, rating in ratings.items() if title[-1] in "05"}
    train_mean = np.mean(
        [rating for title, rating in ratings.items() if title not in held_out]
    )

    with caplog.at_level(logging.INFO, "filmlake"):
        titles, actual, predicted = zip(
            *collect_sorted(predict_title_rating(spark, sample))
        )
    assert dict(zip(titles, actual)) == held_out
    rmse, baseline_rmse = (
        np.sqrt(np.mean((np.array(actual) - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse < 0.9 * baseline_rmse
    assert "RMSE" in caplog.text
    assert_same_rows(
        rating_model_error(spark, sample), [(len(held_out), rmse, baseline_rmse)]
    )

    inverted_expr = (
        "if(right(tconst, 1) IN ('0', '5'), 11 - average_rating, average_rating)"
    )
    rerun_df = predict_title_rating(
        spark,
        catalogue_with_column(
            spark, sample, TITLE_RATINGS, "average_rating", inverted_expr
        ),
    )
    assert collect_sorted(rerun_df.drop("actual_rating")) == list(
        zip(titles, predicted)
    )


@pytest.mark.parametrize("training", [[], ["tt1"], ["tt1", "tt2", "tt3"]])
def test_rating_model_handles_little_or_no_training_data(spark, tmp_path, training):
    train_rows = [
        {"tconst": title, "title_type": "movie", "genres": "Drama"}
        for title in training
    ]
    test_rows = [
        {"tconst": "tt5"},
        {"tconst": "tt10", "title_type": "new", "runtime_minutes": "-3", "genres": ","},
    ]
    ratings = [(row["tconst"], 10.0, 1) for row in train_rows + test_rows]
    input_dir = write_inputs(
        tmp_path, title_basics=train_rows + test_rows, title_ratings=ratings
    )
    rows = collect_sorted(predict_title_rating(spark, input_dir))
    assert rows == [
        (title, 10.0, 10.0 if training else 5.5) for title in ("tt10", "tt5")
    ]


def test_rare_feature_excluded_from_regression_still_affects_predictions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rating_model, "_REGRESSION_TRAITS", 3)
    genres = {f"tt{i}": "Lauded" if i < 10 else "Panned" for i in range(1, 20)}
    input_dir = write_inputs(
        tmp_path,
        title_basics=[
            {"tconst": title, "genres": genre} for title, genre in genres.items()
        ],
        title_ratings=[
            (title, 9.0 if genre == "Lauded" else 3.0, 1)
            for title, genre in genres.items()
        ],
    )
    assert all(
        abs(actual - predicted) < 1
        for _, actual, predicted in collect_sorted(
            predict_title_rating(spark, input_dir)
        )
    )


def test_links_synthetic_typos_aliases_and_namesakes_to_correct_ids(spark, tmp_path):
    rng = random.Random(1)
    people, films, expected = [], [], {}
    for i in range(60):
        first, last, alias = (
            "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=7)).title()
            for _ in range(3)
        )
        # The namesake has a lower ID and more credits, so only shared films can disambiguate the two.
        people += [
            {"nconst": f"nm{prefix}{i:02}", "primary_name": f"{first} {last}"}
            for prefix in (1, 2)
        ]
        spelling = [
            f"{first} {last[:-1]}z",
            alias,
            f"{first[0]}. {last}",
            f"{last} {first}",
        ][i % 4]
        expected[spelling] = f"nm2{i:02}"
        films += [(spelling, f"nm2{i:02}")] * (2 if spelling == alias else 1) + [
            ("unknown", f"nm1{i:02}")
        ] * 3
    input_dir = write_inputs(
        tmp_path,
        name_basics=people,
        title_basics=[
            {"tconst": f"tt{i}", "primary_title": str(i), "start_year": 2000}
            for i in range(len(films))
        ],
        title_crew=[(f"tt{i}", person, None) for i, (_, person) in enumerate(films)],
        regional_films=[
            {"title": str(i), "release_year": 2000, "director": name}
            for i, (name, _) in enumerate(films)
        ],
    )
    links = link_directors_learned(spark, input_dir).collect()
    assert {link.regional_director: link.nconst for link in links} == expected
    assert all(
        (link.confidence == 1) == (link.convention == "word_order") for link in links
    )


def test_models_handle_empty_input(spark, empty):
    assert predict_title_rating(spark, empty).count() == 0
    assert link_directors_learned(spark, empty).count() == 0


def test_director_links_generalize_to_held_out_films(spark, sample):
    masked_catalogue = catalogue_with_column(
        spark,
        sample,
        REGIONAL_FILMS,
        "release_year",
        "if(release_year % 3 = 0, NULL, release_year)",
    )
    linked_names = {
        row.regional_director: row.primary_name
        for row in link_directors_learned(spark, masked_catalogue).collect()
    }
    query = f"""
    SELECT DISTINCT regional_director, main_director FROM ({DIRECTOR_NAME_AGREEMENT}) JOIN title_basics USING (tconst)
    WHERE start_year % 3 = 0 AND agreement <> 'different'
    """
    expected = run_sql(sample, query)[1]
    assert len(expected) > 100
    assert np.mean([linked_names[name] == person for name, person in expected]) > 0.95


def test_director_links_use_spelling_and_shared_films(spark, tmp_path, any_size):
    people = [
        "Ada Vale",
        "Ada Vale",
        "Bo Renn",
        "Cy Moor",
        "Cal Moor",
        "Dev Oakes",
        "Eli Stone",
        "Stone Eli",
        None,
    ]
    shared_credits = [
        ("Vale Ada", 1),
        ("Renn Bo", 2),
        ("Maestro", 5),
        ("Maestro", 5),
        ("Stranger", 3),
        ("unknown", 8),
    ]
    regional_only_names = ["C. Moor", "bo-renn.", "Dev Oaks", "Eli Stone", "???"]
    input_dir = write_inputs(
        tmp_path,
        name_basics=[
            {"nconst": f"nm{i}", "primary_name": name} for i, name in enumerate(people)
        ],
        title_basics=[
            {"tconst": f"tt{i}", "primary_title": f"Film {i}", "start_year": 2000}
            for i in range(6)
        ],
        title_crew=[
            (f"tt{i}", f"nm{person}", None)
            for i, (_, person) in enumerate(shared_credits)
        ],
        regional_films=[
            {"title": f"Film {i}", "release_year": 2000, "director": name}
            for i, name in enumerate(
                [*(name for name, _ in shared_credits), *regional_only_names]
            )
        ],
    )
    links_df = link_directors_learned(spark, input_dir).select(
        "regional_director", "nconst", "convention", "n_shared_films"
    )
    assert collect_sorted(links_df) == [
        ("???", None, None, None),
        ("C. Moor", "nm3", "initial", 0),
        ("Dev Oaks", "nm5", "one_edit", 0),
        ("Eli Stone", "nm6", "exact", 0),
        ("Maestro", "nm5", "alias", 2),
        ("Renn Bo", "nm2", "word_order", 1),
        ("Stranger", None, None, None),
        ("Vale Ada", "nm1", "word_order", 1),
        ("bo-renn.", "nm2", "case_or_punctuation", 0),
    ]
    conventions_df = director_spelling_conventions(spark, input_dir)
    assert_same_rows(
        conventions_df,
        [("word_order", unique, True, 1, 1, 2 / 3) for unique in (False, True)],
    )
