"""Tests for column expressions against hand-computed cases and plain Python. All malformed text is synthetic."""

import csv
import json
import sys
from datetime import date

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filmlake.functions import dates, delimited, numbers, text
from filmlake.functions.quoting import sql_name, sql_text
from tests.support import evaluate

DATE_PARTS_SCHEMA = "year long, month string, day long"


def text_list_strategy(*fragments: str):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=9).map("".join),
        min_size=150,
        max_size=150,
    )


def assert_evaluates_to(spark, column_fn, cases: dict, schema: str = "value string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, schema))) == cases


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert text.WHITESPACE == "".join(regex.findall(r"\p{White_Space}", all_chars))


@given(text_list_strategy(",", " ", "\n", "\u00a0", "\u3000", "a", "\u200b"))
def test_list_entries_splits_and_trims(spark, values):
    expected = [
        [entry.strip(text.WHITESPACE) for entry in value.split(",")] for value in values
    ]
    assert evaluate(spark, text.list_entries, values) == expected


def test_first_entry_splits_on_any_separator(spark):
    cases = {
        "action/drama,comedy": "action",
        "a ,b/c": "a ",
        ",a": "",
        "solo": "solo",
        None: None,
    }
    assert_evaluates_to(spark, lambda value: text.first_entry(value, ",/"), cases)


def test_first_json_string_cases(spark):
    cases = {
        '["A","B"]': "A",
        '["Smith, John"]': "Smith, John",
        ' [ "K\\u00e8l \\"Ace\\"" , 2 ]\n': 'Kèl "Ace"',
        '[""]': "",
        **dict.fromkeys(
            [
                "[]",
                "\\N",
                "Narrator",
                '["Cut',
                '["A","B',
                '["A",]',
                "['A']",
                '[1,"A"]',
                '"A"',
                None,
            ]
        ),
        **dict.fromkeys(
            [
                '["A"] x',
                '["A"]]',
                '["A"]}]',
                '["A"],"items":["B"]',
                '["A\tB"]',
                '[["A"]]',
            ]
        ),
        '["A"],"end":[]}': None,
    }
    assert_evaluates_to(spark, text.first_json_string, cases)


@given(
    text_list_strategy('"a"', '"b,\\n"', ",", ",", "]", "[", " ", "1", '"', "\\", "}")
)
def test_first_json_string_matches_json_parser(spark, fragments):
    def parse_first_string(value):
        try:
            items = json.loads(value)
        except ValueError:
            return None
        return items[0] if items and isinstance(items[0], str) else None

    values = [
        f"[{prefix}{fragment}]" for fragment in fragments for prefix in ("", '"x"')
    ]
    assert evaluate(spark, text.first_json_string, values) == [
        parse_first_string(value) for value in values
    ]


def test_text_tokenization_and_normalization(spark):
    assert_evaluates_to(
        spark,
        text.name_words,
        {"Re\u0301n-O'Hara, Jr. 2": ["re\u0301n", "o", "hara", "jr", "2"], "...": []},
    )
    assert_evaluates_to(spark, text.spaced_words, {" A.\u00a0Rao ": ["a.", "rao"]})
    assert_evaluates_to(spark, text.plain_form, {"CafÉ: No. 2!": "caféno2", "?": ""})
    assert_evaluates_to(
        spark,
        text.legal_name,
        {"Height(in cm)": "Height_in_cm_", "näme\U0002000b": "n_me_"},
    )


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        [
            "",
            "\\N",
            "1e3",
            "12.",
            ".5",
            "90 min",
            "\u0661",
            "\x011",
            "1\u00a0",
            "--1",
            None,
        ]
    )
    boundary_cases = {"-9223372036854775808": -(2**63), "9223372036854775808": None}
    assert_evaluates_to(
        spark,
        numbers.parse_integer,
        {
            "+007": 7,
            "12.5": None,
            " 1": None,
            "1\n": None,
            **boundary_cases,
            **invalid_cases,
        },
    )
    assert_evaluates_to(
        spark,
        lambda value: numbers.parse_integer(value, padded=True),
        {"\t-12 \n": -12, "1 2": None, **invalid_cases},
    )
    assert_evaluates_to(
        spark,
        numbers.parse_decimal,
        {"-12.50": -12.5, "7": 7.0, "NaN": None, "1d": None, **invalid_cases},
    )


def test_nearest_whole_rounds_half_up_and_saturates(spark):
    cases = {2.5: 3, 2.49: 2, -2.5: -3, 1e300: 9 * 10**18, None: None}
    assert_evaluates_to(spark, numbers.nearest_whole, cases, "value double")


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [(201, 200, 1.01), (-201, 200, -1.01), (100_499, 100_000, 1.0), (0, 3, 0.0)],
)
def test_rounded_mean_is_exact_at_rounding_midpoints(spark, total, count, mean):
    df = spark.range(count).select(
        F.when(F.col("id") == 0, total).otherwise(0).alias("value")
    )
    assert df.agg(numbers.rounded_mean(F.col("value"), 2)).first()[0] == mean


def test_dates_from_parts(spark):
    cases = {
        (2012, "aug", 5): (date(2012, 8, 5), None),
        (1950, None, None): (date(1950, 1, 1), None),
        (1950, "mm", 31): (date(1950, 1, 31), None),
        (2000, "FEB", 29): (date(2000, 2, 29), None),
        (1900, "FEB", 29): (None, "bad_day"),
        (2000, "JAN", 2**40): (None, "bad_day"),
        (2013, "SEPT", 0): (None, "bad_month"),
        (None, "SEPT", 0): (None, "bad_year"),
        (2**40, "JAN", 1): (None, "bad_year"),
    }
    assert_evaluates_to(
        spark,
        lambda *parts: F.struct(
            dates.build_date(*parts), dates.date_error_code(*parts)
        ),
        cases,
        DATE_PARTS_SCHEMA,
    )


def test_strict_build_date_raises_on_invalid_parts(spark):
    def build_date_strict(*parts):
        return dates.build_date(*parts, strict=True)

    assert evaluate(
        spark, build_date_strict, [(2012, "AUG", 5)], DATE_PARTS_SCHEMA
    ) == [date(2012, 8, 5)]
    with pytest.raises(PySparkException, match="bad_month in year 2013, month SEPT"):
        evaluate(spark, build_date_strict, [(2013, "SEPT", 1)], DATE_PARTS_SCHEMA)


def test_decade_labels(spark):
    assert_evaluates_to(
        spark,
        dates.decade_label,
        {1999: "1990", 5: "0", 0: "unknown", None: "unknown"},
        "value long",
    )


@given(text_list_strategy('"', '"', '""', ",", ",", "a", " ", "\\", "\u2028"))
def test_csv_fields_match_strict_csv_reader(spark, lines):
    def parse_fields(line):
        try:
            return next(csv.reader([line], strict=True)) or [""]
        except csv.Error:
            return None

    actual = evaluate(
        spark,
        lambda line: F.transform(delimited.csv_fields(line), delimited.unquoted),
        lines,
    )
    assert actual == [parse_fields(line) for line in lines]


@given(text_list_strategy("\t", "\t", '"', ",", "\r", "\n", "a", " ", "\\N", "$1"))
def test_tabs_to_csv_uses_minimal_quoting_and_round_trips(spark, lines):
    def quote_if_needed(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"\r\n')
            else field
        )

    csv_lines = evaluate(spark, delimited.tabs_to_csv, lines)
    assert csv_lines == [
        ",".join(map(quote_if_needed, line.split("\t"))) for line in lines
    ]
    parsed_rows = evaluate(
        spark,
        lambda line: F.transform(delimited.csv_fields(line), delimited.unquoted),
        csv_lines,
    )
    assert parsed_rows == [line.split("\t") for line in lines]


def test_very_long_values_are_not_truncated(spark):
    n = 200_000
    assert (
        evaluate(spark, delimited.csv_fields, ['"' + 'a"",' * n + '"' + ",b" * n])[0][
            -n:
        ]
        == ["b"] * n
    )
    assert evaluate(
        spark, text.first_json_string, ["[" + '"a",' * n + '"z"]', "[" + '"a",' * n]
    ) == ["a", None]
    assert evaluate(spark, text.list_entries, ["a" + " " * n + "b" + " " * n]) == [
        ["a" + " " * n + "b"]
    ]


def test_sql_quoting_round_trips(spark):
    unescaped_text = "it's \\N `x`"
    result_df = spark.sql(
        f"SELECT {sql_text(unescaped_text)} AS {sql_name(unescaped_text)}"
    )
    assert result_df.first().asDict() == {unescaped_text: unescaped_text}
