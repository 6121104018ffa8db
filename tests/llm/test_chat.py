"""Tests that chat formatting round-trips exactly. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS
from trialmill.llm.chat import (
    ChatTemplate,
    compute_digests,
    format_conversations,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>", "\n", "<|end|>", ("<|start|>", "<|end|>"), "~", train_closing=True
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_mask(table, capsys):
    turns_df = table(
        [(1, 1, "assistant", "No <|end|>~"), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    formatted_df = format_conversations(turns_df, TAGGED_TEMPLATE)
    (actual,) = formatted_df.collect()
    assert (
        actual.formatted == "<|start|>user\nHi<|end|><|start|>assistant\nNo ~2~0<|end|>"
    )
    assert [segment.text for segment in actual.segments if segment.loss] == [
        "No ~2~0",
        "<|end|>",
    ]
    formatted_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_escaping_prevents_turn_injection(table, template):
    rng = random.Random(1)
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.controls,
    ]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *(marker[2:] for marker in markers),
    ]
    fragments += [template.escape, *"0123#:\n😀"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    turns = [(make_adversarial_text(), make_adversarial_text()) for _ in range(1000)]
    turns_df = table(
        [(0, turn, *message) for turn, message in enumerate(turns)], TURNS_SCHEMA
    )
    parsed_df = format_conversations(turns_df, template).select(
        parse_turns(col("formatted"), template)
    )
    assert list(map(tuple, parsed_df.first()[0])) == turns


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_accepts_exactly_the_valid_role_sequences(table, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": None}
    sequences = [
        "".join(seq) for size in range(1, 6) for seq in product(roles, repeat=size)
    ]
    rows = [
        (n, turn, roles[r], "")
        for n, seq in enumerate(sequences)
        for turn, r in enumerate(seq)
    ]
    formatted_df = format_conversations(
        table(rows[::-1], TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    expected = {
        (n, bool(re.fullmatch("s?u(au)*a?", seq))) for n, seq in enumerate(sequences)
    }
    assert set(collect_tuples(formatted_df.select("conv_id", "valid"))) == expected
    assert formatted_df.agg(F.max("n_turns")).first()[0] == min(turns_per_part, 5)


def test_edge_case_turns_round_trip_in_order(table, as_if_large):
    texts = [*EDGE_CASE_TEXTS, "long \\0 " * 50_000, "</turn>\n"]
    conversations = {
        1: [
            (turn - 3, ["user", "assistant"][turn % 2], text)
            for turn, text in enumerate(texts)
        ],
        2: [
            (0, "user", "q"),
            *[(1, "assistant", "a")] * 2,
            (1, "user", "tie"),
            (None, None, "z"),
        ],
        None: [(0, "user", None)],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                conv_id != 2,
            )
        )
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    digests_df = compute_digests(
        format_conversations(table(rows[::-1], TURNS_SCHEMA), turns_per_part=4)
    )
    assert_same_rows(digests_df.drop("formatted_chars").collect(), expected)


def test_null_and_duplicate_turn_numbers_respect_part_size_limit(table, as_if_large):
    tied_rows = [(1, 5, "user", f"{n:03}") for n in range(40)] + [
        (1, None, "user", "same")
    ] * 45
    rows = [
        (1, -2, "system", "first"),
        *tied_rows,
        *[(None, 0, "user", "")] * 9,
        (2, 0, "user", "Hi"),
    ]
    formatted_df = format_conversations(
        table(rows[::-1], TURNS_SCHEMA), turns_per_part=8
    )
    parts = (
        formatted_df.withColumn("read", parse_turns(col("formatted")))
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 8
    for conv_id, n_parts in {1: 11, None: 2, 2: 1}.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert [
            tuple(turn) for part in conv_parts for turn in part.read
        ] == expected_turns
        assert {(part.n_parts, part.valid) for part in conv_parts} == {
            (n_parts, conv_id == 2)
        }


def test_empty_input(table):
    assert (
        compute_digests(format_conversations(table([], TURNS_SCHEMA))).collect() == []
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"escape": "#"},
        {"closing": "\n"},
        {"separator": "::"},
        {"final_states": ("none",)},
    ],
)
def test_rejects_invalid_templates(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
