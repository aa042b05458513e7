from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.language import (
    BLOCK_BYTES,
    LanguageModel,
    count_phrases,
    fit_language_model,
    normalise,
)
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text
from tests.support import assert_same_rows


def count_phrases_brute_force(text, sample):
    count = 0
    for start in range(0, len(text), BLOCK_BYTES):
        remaining = text[start : start + BLOCK_BYTES]
        while remaining:
            match_length = max(
                (n for n in range(1, len(remaining) + 1) if remaining[:n] in sample),
                default=1,
            )
            remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=60)
@given(
    st.lists(st.text("abcé ", max_size=40), min_size=1, max_size=4),
    st.text("ab ", max_size=200),
)
def test_automaton_finds_the_longest_matches(texts, sample):
    texts = [normalise(text) for text in (*texts, random_text(sample, 250, "abc"))]
    expected = [[count_phrases_brute_force(text, normalise(sample))] for text in texts]
    assert count_phrases(texts, (normalise(sample),)).tolist() == expected


def test_classifies_holdout_documents_without_label_leakage(
    spark, sample, sample_rows, corpus_folder
):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = queries.languages(spark, sample).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and sum(is_correct) >= 0.98 * len(is_correct) > 100
    )

    docs_df = queries.read_table(spark, sample, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", F.when(queries.is_holdout(), "xx").otherwise(F.col("lang"))
    )
    assert_same_rows(
        queries.languages(spark, corpus_folder(documents=relabelled_df)), predictions
    )


def test_training_and_prediction_handle_edge_cases(spark):
    train_rows = [
        (i, random_text(i, 80, alphabet), alphabet)
        for i in range(6)
        for alphabet in ("abc", "xyz", "日本語")
    ]
    train_rows += [
        (7, None, "nothing"),
        (8, "12 34", "digits"),
        (9, "abc", None),
        (None, "q", "tiny"),
        train_rows[0],
    ]
    model = fit_language_model(
        documents(spark, train_rows, "doc_id bigint, text string, lang string")
    )
    assert set(model.samples) == {"abc", "xyz", "日本語", "tiny"}

    expected = {
        None: "und",
        "": "und",
        "1 + 2 ²": "und",
        "CAB, BAC!": "abc",
        "語本日": "日本語",
    }
    expected[
        random_text("start", 200, "abc") + " " + random_text("rest", 100_000, "xyz")
    ] = "xyz"
    docs_df = documents(spark, [(None, text) for text in (*expected, "")]).withColumn(
        "SCORE", F.lit("replaced")
    )
    predictions = model.identify(docs_df).collect()
    assert len(predictions) == len(expected) + 1 and all(
        row.lang_pred == expected[row.text] for row in predictions
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    assert_extra_columns_preserved(predictions)
    assert model.identify(documents(spark, [])).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    (row,) = (
        LanguageModel({"b": b" abc ", "a": b" abc "})
        .identify(documents(spark, [(1, "abc")]))
        .collect()
    )
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(
        documents(spark, [], "doc_id bigint, text string, lang string")
    )
    assert model.identify(documents(spark, [(1, "abc")])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
