"""Format conversations as training text with a loss mask, and parse them back, using Spark expressions.

Consecutive turns with the same role are merged under one header::

    <|start|>user<|text|>Hello<|more|>Anyone there?<|end|><|start|>assistant<|text|>Yes.<|end|>

A control token inside a role or text is escaped by inserting a backslash after its first character, in addition to
any already there. This prevents turn injection and keeps the escaping reversible.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.columns import alias_columns
from rankflow.llm.expressions import let


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's delimiters, the tokenizer's other special tokens, and the roles included in the loss."""

    start: str = "<|start|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        leading_chars = {"\\", *(token[:1] for token in self.controls)}
        for token in self.controls:
            num_prefix_matches = sum(other.startswith(token) for other in self.controls)
            if (
                len(token) < 2
                or token[0] == "\\"
                or leading_chars & set(token[1:])
                or num_prefix_matches > 1
            ):
                raise ValueError(
                    f"{token!r} could overlap another control string or an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.text, self.more, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape each control token in ``text`` by inserting a backslash after its first character."""
        return F.regexp_replace(text, self._opener(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by :meth:`escape`."""
        return F.regexp_replace(text, self._opener(r"\\++") + r"\\", "$1")

    def _opener(self, backslash_pattern: str) -> str:
        patterns = (
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Conversations are split into parts at turn numbers that are multiples of ``turns_per_part``, so very long ones
    are distributed across rows and tasks. Concatenating the parts in order gives the full text. ``loss_spans`` holds
    the zero-based ``start`` and the ``length``, in code points, of the text of each turn included in the loss.

    Null roles and texts become empty strings, and null turn numbers sort first. Rows with duplicate turn numbers are
    all kept, ordered by role and text. Rows with a null ``conv_id`` form one conversation. Texts are never truncated,
    and other columns are ignored.
    """
    turn_number = F.col("turn").cast("long")
    turn = F.struct(
        *alias_columns(
            turn=turn_number,
            role=F.coalesce("role", F.lit("")),
            text=F.coalesce("text", F.lit("")),
        )
    )
    part = F.floor(F.greatest(turn_number, F.lit(0)) / turns_per_part)
    keyed_df = turns_df.select("conv_id", part.alias("part"), turn.alias("turn"))
    parts_df = keyed_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    def escape_turn(turn: Column) -> Column:
        is_loss_role = turn["role"].isin(*template.learned_roles)
        return F.struct(
            *alias_columns(
                role=template.escape(turn["role"]),
                text=template.escape(turn["text"]),
                learned=is_loss_role,
            )
        )

    def format_part(turns: Column, layout: Column) -> Column:
        segments = F.zip_with(
            layout, turns, lambda span, turn: F.concat(span["lead"], turn["text"])
        )
        spans = F.transform(
            F.filter(layout, lambda _, i: turns[i]["learned"]),
            lambda span: span.dropFields("lead"),
        )
        return F.struct(
            *alias_columns(
                text=F.concat(F.array_join(segments, ""), F.lit(template.end)),
                loss_spans=spans,
            )
        )

    escaped_turns = F.transform("turns", escape_turn)
    formatted_part = let(
        escaped_turns,
        lambda turns: let(
            _compute_turn_layout(turns, template),
            lambda layout: format_part(turns, layout),
        ),
    )
    return parts_df.select("conv_id", "part", F.inline(F.array(formatted_part)))


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's original ``role`` and ``text``, reversing the merging and escaping."""

    def parse_block(role_and_body: Column) -> Column:
        messages = F.split(
            F.substring_index(role_and_body[1], template.end, 1),
            re.escape(template.more),
        )
        role = template.unescape(role_and_body[0])
        return F.transform(
            messages,
            lambda message: F.struct(
                *alias_columns(role=role, text=template.unescape(message))
            ),
        )

    blocks = F.array_remove(F.split(text, re.escape(template.start)), "")
    return F.flatten(
        F.transform(
            blocks,
            lambda block: let(F.split(block, re.escape(template.text)), parse_block),
        )
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each loss span, and concatenate the results without a separator."""
    span_texts = F.transform(
        spans,
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests from formatted parts, for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the text in the loss spans. Hashing requires collecting each conversation into a single row.
    """
    text = F.col("text")
    turns = parse_turns(text, template).alias("turns")
    parsed_part = F.struct(
        "part",
        turns,
        extract_loss_text(text, F.col("loss_spans"), template).alias("learned"),
    )
    conversations_df = formatted_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.learned", "")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    audit_cols = alias_columns(
        n_turns=F.size(turns).cast("long"),
        turns_sha256=F.sha2(F.array_join(lines, ""), 256),
        loss_chars=F.length(loss_text).cast("long"),
        loss_sha256=F.sha2(loss_text, 256),
    )
    return conversations_df.select("conv_id", *audit_cols, "formatted_chars")


def _compute_turn_layout(turns: Column, template: ChatTemplate) -> Column:
    """Compute each turn's delimiter prefix and text span. Consecutive turns with the same role share a block."""

    def append_turn(acc: Column, turn: Column) -> Column:
        end_token = F.when(acc["role"].isNull(), "").otherwise(template.end)
        header = F.concat(
            end_token, F.lit(template.start), turn["role"], F.lit(template.text)
        )
        prefix = F.when(turn["role"] == acc["role"], template.more).otherwise(header)
        start = acc["chars"] + F.length(prefix)
        length = F.length(turn["text"])
        layout = F.array_append(
            acc["places"],
            F.struct(*alias_columns(lead=prefix, start=start, length=length)),
        )
        return F.struct(
            *alias_columns(role=turn["role"], chars=start + length, places=layout)
        )

    empty_layout = F.array().cast(
        "array<struct<lead: string, start: int, length: int>>"
    )
    initial_state = F.struct(
        *alias_columns(
            role=F.lit(None).cast("string"), chars=F.lit(0), places=empty_layout
        )
    )
    return F.aggregate(turns, initial_state, append_turn, lambda acc: acc["places"])
