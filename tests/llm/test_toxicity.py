"""Tests for toxicity scoring. The insults in these tests are made up."""

import pytest
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.toxicity import fit_toxicity_model
from filmlake.llm.toxicity_features import FEATURES, features
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text
from tests.support import evaluate

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, random_text(i, 10 + i % 37) + " you snarg, blort!" * (i % 4 == 0))
        for i in range(200)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    edge_case_rows = [(200, None), (201, ""), (None, "x"), rows[0]]
    edge_case_labels = [(200, 0), (201, None), (None, 1), (0, 0)]
    return fit_toxicity_model(
        documents(spark, rows + edge_case_rows),
        documents(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_holdout_f1_score_meets_threshold(spark, sample, sample_rows):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels")}
    predictions = queries.toxicity_scores(spark, sample).collect()
    assert len(predictions) == len(sample_rows("documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    n_true_positives = outcomes.count((1, 1))
    n_misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * n_true_positives / (2 * n_true_positives + n_misclassified) >= 0.8


def test_features_match_hand_computed_values(spark):
    def extract_features(text):
        return features(text, [{"snarg": 2.0, "ox ": 1.0}], F.lit(0))

    (values,) = evaluate(
        spark, extract_features, [" YOU big sn4rgs!! an ox, not oxen ever "]
    )
    actual = dict(zip(FEATURES, values))
    assert actual["n_words"] == 8 and actual["lexicon_weight_rate"] == 3 / 8
    assert [actual[f"lexicon_count_{level}"] for level in (1.0, 2.0, 3.0)] == [2, 1, 0]
    assert (
        actual["second_person_rate"] == 1 / 8
        and actual["second_person_proximity"] == 2 / 2 + 1 / 4
    )
    assert (
        actual["capitals_rate"]
        == actual["exclamation_rate"]
        == actual["obfuscation_rate"]
        == 1 / 8
    )
    assert (
        actual["punctuation_rate"] == 3 / 8
        and actual["obfuscated_lexicon_rate"] == 2 / 8
    )


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, random_text("clean", 30)),
        (3, random_text("clean", 30)),
    ]
    clean_rows.append((4, "some plain words " * 400_000))
    toxic_rows = [
        (5, random_text("rude", 30) + " you snarg, blort!"),
        (None, random_text("hidden", 30) + " you sn4rg, b.l.0.r.t!"),
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    scores = {
        row.text: row.score
        for row in model.score(docs_df.withColumn("score", F.lit("replaced"))).collect()
    }
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )

    filtered_rows = model.drop_toxic(docs_df).collect()
    assert [row[:2] for row in filtered_rows] == clean_rows
    assert_extra_columns_preserved(filtered_rows)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0), (9, 1)], 0.0), ([(1, 1), (2, 7)], 1.0)]
)
def test_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    scored_df = fit_toxicity_model(
        docs_df, documents(spark, labels, LABELS_SCHEMA)
    ).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [score, score]


@pytest.mark.parametrize("texts", [("fine words", "you snarg"), ("", None), ("", " ")])
def test_fits_with_only_two_labeled_documents(spark, texts):
    docs_df = documents(spark, enumerate(texts))
    scored_df = fit_toxicity_model(
        docs_df, documents(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), n_trees=2
    ).score(docs_df)
    clean_score, toxic_score = (row.score for row in scored_df.collect())
    assert 0 <= clean_score <= toxic_score <= 1
