"""Chat formatting as a relational query, using only native Spark expressions.

A conversation's turns are collected as structs and sorted. Adjacent turns with the same role are
merged into a block, and the blocks are concatenated::

    <s>user[TEXT]Hello[NEXT]Are you there?</s><s>assistant[TEXT]Yes.</s>

Control strings inside roles and texts are escaped with a backslash, so a text cannot inject a
turn and ``ChatTemplate.parse`` recovers every original turn.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    md5,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from riskframe.errors import InputError
from riskframe.functions.columns import floor_divide, nulls_last
from riskframe.llm.texts import null_to_empty
from riskframe.operators.running import count_before, running_totals

TURNS_PER_PART = 1_024

_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus other ``reserved`` strings that must also be escaped in texts."""

    block_start: str = "<s>"
    first_text: str = "[TEXT]"
    next_text: str = "[NEXT]"
    block_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self) -> None:
        # These rules prevent a control string from forming across a text/delimiter boundary.
        controls = self._controls
        forbidden = {"\\"} | {control[:1] for control in controls}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden & set(c[1:]) for c in controls
        ) or any(left.startswith(right) for left, right in permutations(controls, 2)):
            raise InputError(
                "Control strings need two characters and no backslash. None may begin another, "
                "or hold the first character of any of them further on."
            )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and each control string's first character."""
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._controls)
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, as structs of ``role`` and ``text``."""

        def parse_block(role_and_body: Column) -> Column:
            role = self.unescape(
                substr(role_and_body[0], lit(len(self.block_start) + 1))
            )
            return transform(
                split(role_and_body[1], re.escape(self.next_text)),
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = array_remove(split(formatted, re.escape(self.block_end)), "")
        split_blocks = transform(blocks, lambda b: split(b, re.escape(self.first_text)))
        return flatten(transform(split_blocks, parse_block))

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Concatenate the text covered by ``spans``, in order and without separators, unescaped."""

        def extract_span(span: Column) -> Column:
            return substr(formatted, span["start"] + 1, span["end"] - span["start"])

        return self.unescape(array_join(transform(spans, extract_span), ""))

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.block_start,
            self.first_text,
            self.next_text,
            self.block_end,
            *self.reserved,
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learned_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``: the zero-based
    start and end offsets, in code points, of each ``learned_role`` text. Conversations with more
    than ``turns_per_part`` turns are split into parts, so no row or task has to hold one in full.

    Null roles and texts are treated as empty, and a null ``conv_id`` is a valid grouping key.
    Null turn numbers sort last. Rows with the same turn number are all kept, including
    duplicates, and are ordered by role and then by the MD5 of their text.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        null_to_empty(col("role")).alias("role"),
        null_to_empty(col("text")).alias("text"),
    ).withColumn("digest", md5("text"))
    sort_keys = [*nulls_last("turn"), col("role"), col("digest")]
    numbered = running_totals(
        normalized, ["conv_id"], sort_keys, {"position": count_before()}
    )

    part = floor_divide(col("position"), turns_per_part).alias("part")
    sorted_turns = sort_array(collect_list(struct("position", "role", "text")))
    segments = _render_segments(
        _merge_adjacent_turns(sorted_turns), template, learned_role
    )
    parts = numbered.groupBy("conv_id", part).agg(segments.alias("pieces"))
    return parts.select(
        "conv_id",
        "part",
        array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each with a ``role`` and its consecutive ``texts``."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last_block = try_element_at(blocks, lit(-1))
        new_texts = array(turn["text"])
        previous_blocks = F.slice(blocks, 1, size(blocks) - 1)
        merged = concat(
            previous_blocks, make_block(concat(last_block["texts"], new_texts))
        )
        is_same_role = last_block["role"] == turn["role"]
        return when(is_same_role, merged).otherwise(
            concat(blocks, make_block(new_texts))
        )

    return aggregate(turns, array().cast(_BLOCKS_SCHEMA), merge_turn)


def _render_segments(
    blocks: Column, template: ChatTemplate, learned_role: str
) -> Column:
    """Render blocks as ordered delimiter and escaped text segments, each with a loss mask flag."""

    def make_segment(text: Column | str, is_learned: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(is_learned).alias("is_learned"))

    def render_block(block: Column) -> Column:
        role = template.escape(block["role"])
        header = concat(lit(template.block_start), role, lit(template.first_text))

        def render_text(text: Column, index: Column) -> Column:
            delimiter = when(index == 0, header).otherwise(template.next_text)
            is_learned = block["role"] == learned_role
            return array(
                make_segment(delimiter), make_segment(template.escape(text), is_learned)
            )

        segments = flatten(transform(block["texts"], render_text))
        return concat(segments, array(make_segment(template.block_end)))

    return flatten(transform(blocks, render_block))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment["text"])
        span = array(struct(acc["end"].alias("start"), end.alias("end")))
        spans = when(segment["is_learned"], concat(acc["spans"], span))
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial = struct(lit(0).alias("end"), array().cast(_SPANS_SCHEMA).alias("spans"))
    return aggregate(segments, initial, accumulate_spans)["spans"]
