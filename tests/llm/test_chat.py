"""Tests for chat template formatting. All conversations are synthetic."""

from collections import defaultdict
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filmlake.llm.chat import INSTRUCTION_TEMPLATE, RoleFormat, format_conversations
from filmlake.llm.queries import compute_chat_digests, read_table
from tests.llm.corpus import assert_no_python_udfs, documents, sha256
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
TEXT_FRAGMENTS = [
    *INSTRUCTION_TEMPLATE.markers,
    INSTRUCTION_TEMPLATE.escape,
    "[",
    "<",
    "/s>",
    "INST]",
    "\n",
    "\\",
    "$1",
    "😀",
]


def brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_formats_conversation_with_expected_text_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "Use </s>."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "How?"),
    ]
    (row,) = format_conversations(documents(spark, rows, TURNS_SCHEMA)).collect()
    assert row.text == "<s>[SYS]Be brief.[/SYS][INST]How?[/INST][ANSWER]Use <␛/s>.</s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["Use <␛/s>."]
    assert (row.part, row.state, row.valid) == (0, "answered", True)


def test_sample_conversations_round_trip(spark, sample, sample_rows):
    result_df = compute_chat_digests(read_table(spark, sample, "conversations"))
    assert_same_rows(
        result_df.select(*DIGEST_COLUMNS),
        brute_force(row.values() for row in sample_rows("conversations")),
    )
    assert_no_python_udfs(result_df)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map("".join),
        min_size=60,
        max_size=60,
    )
)
def test_special_tokens_and_edge_cases_round_trip(spark, texts):
    rows = [
        (i // 6, i * 700, ["user", "assistant", texts[i - 1]][i % 3], text)
        for i, text in enumerate(texts)
    ]
    rows += [
        (None, None, None, None),
        (None, 5, "assistant", "b"),
        (None, 5, "assistant", "a"),
        (None, -3, "user", ""),
    ]
    rows += 2 * [(99, 0, "assistant", "long </s> " * 50_000)]
    assert_same_rows(
        compute_chat_digests(documents(spark, rows, TURNS_SCHEMA)).select(
            *DIGEST_COLUMNS
        ),
        brute_force(rows),
    )


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_turn_order_is_validated_across_parts(spark, turns_per_part):
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
        "-": None,
    }
    expected = {
        "ua": "answered",
        "suataua": "answered",
        "ua" * 50: "answered",
        "suau": "asked",
        "s": "instructed",
    }
    expected |= dict.fromkeys(
        ["a", "uaa", "uaus", "uauaxua", "u-a", "ua" * 20 + "uua"], "out_of_order"
    )
    rows = [
        (sequence, turn, roles[code], "x")
        for sequence in expected
        for turn, code in enumerate(sequence)
    ]
    turns_df = documents(
        spark, rows, TURNS_SCHEMA.replace("conv_id bigint", "conv_id string")
    )
    parts = format_conversations(turns_df, turns_per_part=turns_per_part).collect()
    assert {(row.conv_id, row.state) for row in parts} == set(expected.items())
    assert all(row.valid == (row.state == "answered") for row in parts)
    assert all(row.text.startswith("<s>") == (row.part == 0) for row in parts)
    assert all(len(row.segments) <= 1 + 3 * turns_per_part for row in parts)


@pytest.mark.parametrize("tied_turn", [None, 7])
def test_part_size_is_bounded_with_duplicate_turn_numbers(spark, tied_turn):
    rows = [(None, tied_turn, "user", f"say {i % 40}") for i in range(2500)] + [
        (None, -5000, "system", "first")
    ]
    turns_df = documents(spark, rows, TURNS_SCHEMA)
    parts = format_conversations(turns_df).orderBy("part").collect()
    assert [(row.part, row.n_parts) for row in parts] == [
        (part, 4) for part in range(4)
    ]
    assert [len(row.segments) // 3 for row in parts] == [1, 1024, 1024, 452]
    assert_same_rows(
        compute_chat_digests(turns_df).select(*DIGEST_COLUMNS), brute_force(rows)
    )


def test_empty_table_has_no_conversations(spark):
    assert compute_chat_digests(documents(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "<<s>>"},
        {"begin": "[INST"},
        {"escape": "/"},
        {"other_role": RoleFormat("[INST]", "[END]")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
