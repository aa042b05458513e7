"""Helpers for building and checking small test corpora. All text is synthetic."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "hash",
    "group",
    "label",
    "first",
    "count",
    "words",
    "window",
    "features",
    "draw",
    "a.b",
)


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate seeded random words. Texts from different seeds share no long passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(2)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(rows) -> None:
    """Assert that the collected rows are non-empty and preserve the extra columns from :func:`documents`."""
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan has no Python, Pandas or Arrow operators."""
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def span_report(
    doc_id: int, spans: list[tuple[str, int, int]], kinds: list[str]
) -> tuple:
    """Return the document ID, the span count per kind, and a digest of the sorted spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return (
        doc_id,
        *counts,
        sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)),
    )
