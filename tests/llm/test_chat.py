"""Tests that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rankflow.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(turns):
    for conv_id in sorted(
        {turn[0] for turn in turns}, key=lambda key: (key is not None, key)
    ):
        conv_turns = [
            (n is not None, n, role or "", text or "")
            for key, n, role, text in turns
            if key == conv_id
        ]
        messages = [(role, text) for _, _, role, text in sorted(conv_turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), digest(
            "".join(f"{r}\n{t}\n" for r, t in messages)
        ), len(loss_text), digest(loss_text)


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    turns = [
        (1, 2, "assistant", "Yes 🙂"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "[INST]"),
        (1, 3, "assistant", "So?"),
    ]
    [row] = format_conversations(table(spark, turns, TURNS_SCHEMA)).collect()
    assert row.text == (
        "<|start|>user<|text|>Hi<|more|>[\\INST]<|end|><|start|>assistant<|text|>Yes 🙂<|more|>So?<|end|>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "Yes 🙂",
        "So?",
    ]


def test_escapes_control_tokens_in_text_and_roles(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "\\",
        "\\\\",
        "[",
        "|",
        "|end|>",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "a",
    ]
    messages = [
        ("".join(rng.choices(fragments, k=2)), "".join(rng.choices(fragments, k=8)))
        for _ in range(200)
    ]
    formatted = format_conversations(
        table(spark, [(0, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA)
    )
    [(text, parsed)] = formatted.select("text", parse_turns(F.col("text"))).collect()
    assert [tuple(turn) for turn in parsed] == messages
    assert not any(token in text for token in template.reserved)


def test_handles_edge_case_rows_and_long_conversations(spark, many_partitions):
    turns = [
        (1, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 30_000)])
    ]
    turns += [(2, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    turns += [(2, None, None, "c"), (None, -5, "tool", "d")]
    turns += [
        (3, n, ("user", "assistant")[n % 3 > 0], f"turn {n}") for n in range(2_000)
    ]
    formatted = format_conversations(table(spark, turns, TURNS_SCHEMA))
    assert formatted.filter("conv_id = 3").count() == 8
    assert collect_sorted_rows(
        audit_conversations(formatted).drop("formatted_chars")
    ) == list(expected_audit(turns))


def test_handles_empty_input(spark):
    assert (
        audit_conversations(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(reserved=("<<SYS>>",))
