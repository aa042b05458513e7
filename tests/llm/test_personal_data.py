"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import random
import re

from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.personal_data import find_personal_data
from filmlake.llm.spans import redact_spans
from tests.llm.corpus import assert_extra_columns_preserved, documents, span_report
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    "a@b.c",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0",
    "255",
    "256",
    "10.0.0.1",
    "4111111111111111",
    "😀",
    "٣",
]


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn_check(card_digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19
        and passes_luhn_check(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def brute_force(doc_id, text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return span_report(doc_id, spans, list(PII_RULES))


def collect_findings(spark, texts):
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_core_pii_kinds_match_brute_force(spark, sample_rows, corpus_folder):
    rng = random.Random(0)
    fuzzed_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(3000)]
    rows = list(
        enumerate(
            [
                None,
                "",
                *fuzzed_texts,
                *(row["text"] for row in sample_rows("documents")),
            ]
        )
    )
    rows += [rows[5], (None, "a@b.c")]
    expected = [brute_force(*row) for row in rows]
    result_df = queries.personal_data_spans(
        spark, corpus_folder(documents=documents(spark, rows))
    )
    assert_same_rows(result_df.drop("spans"), expected)
    assert all(any(row[i] for row in expected) for i in range(1, 5))


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE89370400440532013001": [],
        "4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 0.7)],
        "Visa: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "Visa: 4111111111111112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "at 2001:db8::1 or 2024:10:30": [("ipv6", "2001:db8::1", 0.6)],
        "123-45-6789 and (212) 555-0100": [],
        "SSN 123-45-6789, not 000-45-6789": [("ssn", "123-45-6789", 0.7)],
        "call (212) 555-0100": [("local_phone", "(212) 555-0100", 0.7)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
    }
    assert collect_findings(spark, expected) == list(expected.values())


def test_scans_long_character_runs_in_linear_time(spark):
    text = "a" * 1_000_000 + " " + "7" * 1_000_000 + " x@example.org"
    assert collect_findings(spark, [text]) == [[("email", "x@example.org", 0.9)]]


def test_redaction_replaces_overlapping_spans_once(spark):
    expected = {
        None: None,
        "": "",
        "😀 10.0.0.1@example.org, 10.0.0.2.": "😀 [EMAIL], [IP].",
    }
    pii_df = find_personal_data(
        documents(spark, enumerate(expected)).withColumn("spans", F.lit("replaced"))
    )
    rows = pii_df.withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"))
    ).collect()
    assert [row.text for row in rows] == list(expected.values())
    assert_extra_columns_preserved(rows)


def test_redaction_handles_many_spans_and_long_gaps(spark):
    gaps = [
        "😀\n" * 700 + " ",
        " " * 1024,
        *(" é " * (i % 7 + 1) for i in range(60_000)),
        " " + "x" * 5000,
    ]
    pii_df = find_personal_data(documents(spark, [(1, "a@example.org".join(gaps))]))
    assert pii_df.select(redact_spans(F.col("text"), F.col("spans"))).first()[
        0
    ] == "[EMAIL]".join(gaps)


def test_empty_table_has_no_findings(spark):
    assert collect_findings(spark, []) == []
