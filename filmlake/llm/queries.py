"""Queries that run each operator on a full table of a corpus folder, using production settings.

A folder holds ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings`` as
``<table>.parquet``. Results include counts and digests, so two runs can be compared without their texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_conversations
from filmlake.llm.decontamination import measure_contamination
from filmlake.llm.language import fit_language_model
from filmlake.llm.mixing import cyclic_weights, plan_mix
from filmlake.llm.near_duplicates import find_near_duplicate_groups
from filmlake.llm.neighbours import nearest_neighbours
from filmlake.llm.personal_data import find_personal_data
from filmlake.llm.repeated_lines import remove_repeated_chunks
from filmlake.llm.secrets import find_secrets
from filmlake.llm.toxicity import ToxicityModel, fit_toxicity_model


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~is_holdout())
    return fit_toxicity_model(read_table(spark, folder, "documents"), train_labels)


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 epochs in total and at most 2 per source, with weights cycling through 5, 2 and 1."""
    return plan_mix(docs, cyclic_weights(5, 2, 1), total_epochs=1.5, max_epochs=2)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    predictions = fit_language_model(docs.filter(~is_holdout())).identify(docs)
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.5."""
    scored = corpus_toxicity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in benchmark passages and a digest of the matching item ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return measure_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format conversations, then hash the turns and the text included in the loss, as parsed back from the output.

    Single-part conversations are hashed before the shuffle. SHA-256 cannot be combined from partial digests, so
    the parts of a longer conversation are first collected into one row.
    """
    is_single_part = F.col("n_parts") == 1

    def hash_if_single_part(col_name: str) -> Column:
        return (
            F.when(is_single_part, F.sha2(col_name, 256))
            .otherwise(F.col(col_name))
            .alias(col_name)
        )

    def finalize_digest(col_name: str) -> Column:
        concatenated = F.array_join(F.col("parts")[col_name], "")
        return F.when(is_single_part, concatenated).otherwise(F.sha2(concatenated, 256))

    turn_texts = F.transform(
        "read",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = F.transform(
        F.filter("segments", lambda segment: segment["loss"])["text"],
        template.unescaped,
    )
    parts = format_conversations(turns, template).withColumn(
        "read", template.read_turns(F.col("text"))
    )
    parts = parts.withColumns(
        {"turns": F.array_join(turn_texts, ""), "learned": F.array_join(loss_texts, "")}
    )
    conversations = parts.groupBy("conv_id", "n_parts", "state", "valid").agg(
        F.sum(F.size("read")).alias("n_turns"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "part", hash_if_single_part("turns"), hash_if_single_part("learned")
                )
            )
        ).alias("parts"),
        F.sum(F.length("learned")).alias("loss_chars"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        finalize_digest("turns").alias("turns_sha256"),
        "loss_chars",
        finalize_digest("learned").alias("loss_sha256"),
        "formatted_chars",
        "state",
        "valid",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data in each document, with counts and a digest of the four main kinds."""
    return _build_span_report(
        find_personal_data(read_table(spark, folder, "documents")),
        ["email", "ip", "card", "phone"],
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of the rule-based findings."""
    return _build_span_report(
        find_secrets(read_table(spark, folder, "documents")),
        ["assign", "access", "hex"],
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words :func:`plan_standard_mix` samples from each document, including repeats."""
    plan = plan_standard_mix(read_table(spark, folder, "documents"))
    n_sampled_words = F.col("size") * F.col("n_copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "n_copies",
    )


def _build_span_report(findings: DataFrame, main_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in main_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*main_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
