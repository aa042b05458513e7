"""Tests for secret detection. All credentials in these tests are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.secrets import find_secrets, max_window_entropy
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    span_report,
)
from tests.support import assert_same_rows, evaluate

TEXT_FRAGMENTS = [
    "token",
    "Api_Key",
    "SECRET",
    "=",
    ": ",
    "'",
    " ",
    "AKIA",
    "Z9Z9Z9",
    "0a1b2c3d4e5f6789",
    "word",
    "😀",
    "\n",
    "ſ",
]
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
SAMPLE_SECRET = "q7Lm2Xc9Vb4Nz8Kd1Rt6Yw3Hs5Jp0Gf"


def brute_force(doc_id, text):
    spans = [
        (secret_type, *match.span())
        for secret_type, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return span_report(doc_id, spans, list(SECRET_RULES))


def entropy(value):
    return -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )


def test_known_secret_formats_match_reference_regexes(
    spark, sample_rows, corpus_folder
):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(2000)]
    repeated_secrets = "é token=abcdefgh " * 20_000
    rows = list(
        enumerate(
            [
                None,
                "",
                repeated_secrets,
                *random_texts,
                *(row["text"] for row in sample_rows("documents")),
            ]
        )
    )
    rows += [rows[5], (None, "passwd:12345678")]
    expected = [brute_force(*row) for row in rows]
    result_df = queries.secret_spans(
        spark, corpus_folder(documents=documents(spark, rows))
    )
    assert_same_rows(result_df.drop("spans"), expected)
    assert_no_python_udfs(result_df)
    assert all(any(row[i] for row in expected) for i in range(1, 4))


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    values = [
        "aaaaaa",
        *("".join(rng.choices("abcdef", k=rng.randint(1, 40))) for _ in range(300)),
    ]
    expected = [
        max((entropy(x[i : i + 6]) for i in range(len(x) - 5)), default=None)
        for x in values
    ]
    assert evaluate(
        spark, lambda value: max_window_entropy(value, "abcdef", 6), values
    ) == pytest.approx(expected)


def test_detects_high_entropy_strings_by_encoding_unless_allowlisted(spark):
    expected = {
        f"é {SAMPLE_SECRET}.": [("entropy_base64", 2, 33)],
        "a" * 500 + SAMPLE_SECRET: [("hex", 0, 500), ("entropy_base64", 0, 531)],
        "9F3A71C0E5B2D8467A1FC39E": [("entropy_hex", 0, 24)],
        "MZ2XW6YT3BOI7QK4RLC5HVDS": [("entropy_base32", 0, 24)],
        "x1" * 30: [],
        "TheQuickBrownFoxJumpsOverALazyDog": [],
        f"sha256-{SAMPLE_SECRET} EXAMPLE{SAMPLE_SECRET} 7c9e6679-f425-40de-a44b-e07fc1f90ae3": [],
    }
    rows = find_secrets(
        documents(spark, enumerate(expected)).withColumn("spans", F.lit("replaced"))
    ).collect()
    assert [[span[:3] for span in row.spans] for row in rows] == list(expected.values())
    assert rows[0].spans[0].entropy == pytest.approx(math.log2(24))
    assert_extra_columns_preserved(rows)
    assert (
        find_secrets(documents(spark, [(1, SAMPLE_SECRET)]), allow_list=["^q7"])
        .first()
        .spans
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
