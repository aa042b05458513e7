"""Tests for the corpus pipeline. All toxic terms are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = random_text("question", 20)
PASSAGE = "\n".join(random_text(("line", i), 6) for i in range(30))


@pytest.fixture
def folder_of(spark, corpus_folder):
    def write_corpus(docs, toxic_ids=()):
        rows = [
            (i, text, None, [None, "web"][len(text or "") % 2], text and len(text) or 0)
            for i, text in docs
        ]
        docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
        extra_columns = {
            name: F.lit("extra")
            for name in ("score", "n_removed_lines", "size", "n_copies")
        }
        labels = [(i, int(i in toxic_ids)) for i, _ in docs]
        return corpus_folder(
            documents=docs_df.withColumns(extra_columns),
            labels=spark.createDataFrame(labels, "doc_id bigint, toxic int"),
            benchmark=spark.createDataFrame(
                [(1, QUESTION)], "item_id bigint, text string"
            ),
        )

    return write_corpus


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, folder_of):
    clean_docs = [(i, random_text(i, 23 + i % 20)) for i in range(100)] + [
        (None, "no id"),
        (100, None),
        (101, PASSAGE),
    ]
    clean_docs += [(102, "plain words " * 100_000)]
    toxic_docs = {
        i: random_text(i, 20 + i % 20) + " you snarg, blort!" for i in range(200, 240)
    }
    dirty_docs = {
        300: PASSAGE,
        301: f"{random_text(301, 9)}\n{PASSAGE}",
        302: random_text(7, 30).title(),
        303: "",
        304: QUESTION,
    }
    corpus_dir = folder_of(
        [*clean_docs, clean_docs[0], *toxic_docs.items(), *dirty_docs.items()],
        toxic_docs,
    )

    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic_docs), {300}, {302, 303}, {304}]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        rows = docs_df.collect()
        expected_ids -= dropped_ids
        assert {
            row.doc_id for row in rows
        } == expected_ids and docs_df.dtypes == input_df.dtypes
    text_by_id = {row.doc_id: row.text for row in rows}
    assert len(text_by_id.pop(301)) < len(PASSAGE) / 2
    assert text_by_id == dict(clean_docs) and len(rows) == len(expected_ids)
    assert all(row.n_chars == len(row.text or "") for row in rows)

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, corpus_dir)
    assert mixed_df.columns == [*input_df.columns, "epoch"]
    assert_extra_columns_preserved(rows := mixed_df.collect())
    assert {row.epoch for row in rows} == {1, 2}


def test_empty_corpus_returns_empty_mix(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []
