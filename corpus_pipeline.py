"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from which it
can read labels or benchmark items. Every stage except the last preserves its input columns, including any extra
ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.columns import pack_rows, unpack_rows
from filmlake.llm.decontamination import drop_contaminated
from filmlake.llm.mixing import apply_mix_plan
from filmlake.llm.near_duplicates import drop_near_duplicates
from filmlake.llm.queries import corpus_toxicity_model, read_table, plan_standard_mix
from filmlake.llm.repeated_lines import remove_repeated_chunks
from filmlake.storage.scratch import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Scores text only, treating null as empty."""
    return corpus_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus and update ``n_chars``.

    Documents reduced to whitespace are dropped. Null texts, empty texts and duplicate rows are kept.
    """
    deduped = remove_repeated_chunks(
        pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unpack_rows(
        deduped.filter(is_unchanged | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, numbering copies in ``epoch``. Null counts as a separate source."""
    packed = pack_rows(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    return unpack_rows(apply_mix_plan(plan_standard_mix(packed)), epoch=F.col("epoch"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    scratch = Scratch(spark, "corpus")
    raw_docs = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = scratch.save(stage(spark, docs, sf_dir))
        if previous is not raw_docs:
            scratch.release(previous)
    return docs
