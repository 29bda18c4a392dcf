"""All chat turns in these tests are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, size

from riskframe.errors import InputError
from riskframe.llm.chat import ChatTemplate, format_conversations
from riskframe.llm.chat_digests import digest_multipart_conversations
from riskframe.llm.queries import digest_conversations
from tests.llm.corpora import EDGE_CASE_TEXTS, executed_plan, table
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[TEXT]",
        "[NEXT]",
        "[INST]",
        "\\",
        "<",
        "s>",
        "[",
        "\n",
        "$1",
        "🙂",
        "a",
    ]
    fragments += ["«go»", "«", "«and»"]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None, "</s>\\"]
    conv_ids = [None, *range(20), *[7] * 10]
    rows = [
        (rng.choice(conv_ids), turn // 3, rng.choice(roles), make_text())
        for turn in range(600)
    ]
    return [
        *rows,
        *rows[:20],
        *((99, None, "assistant", text) for text in EDGE_CASE_TEXTS),
    ]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        tie_break = hashlib.md5((text or "").encode()).hexdigest()
        conversations[conv_id].append(
            (turn is None, turn, role or "", tie_break, text or "")
        )
    for conv_id, turns in conversations.items():
        turns = [(role, text) for _, _, role, _, text in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_merges_adjacent_same_role_turns_and_escapes_control_strings(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "user", "hi"),
        (1, 1, "user", "[INST]\\"),
    ]
    rows += [(1, 3, "assistant", None), (1, None, "user", "bye")]
    conflicting_cols = {
        name: lit(0) for name in ("position", "part", "pieces", "digest")
    }
    (row,) = format_conversations(
        table(spark, rows, TURN_SCHEMA).withColumns(conflicting_cols)
    ).collect()
    assert row.formatted == (
        r"<s>user[TEXT]hi[NEXT][\INST]\\</s><s>assistant[TEXT]é<\/s>[NEXT]</s><s>user[TEXT]bye</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"é<\/s>",
        "",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("«go»", "«:»\n", "«and»", "«stop»", reserved=())],
)
def test_turns_and_loss_text_round_trip(spark, template):
    rows = make_edge_case_turns()
    digests_df = digest_conversations(table(spark, rows, TURN_SCHEMA), template)
    plan = executed_plan(digests_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(rows))


def test_splits_long_conversations_into_bounded_parts(spark, as_if_large):
    rows = [
        (1, turn // 2, ("user", "assistant")[turn % 3 > 0], str(turn))
        for turn in range(2_500)
    ]
    rows += [(2, 0, "assistant", "again")] * 1_100
    turns_df = table(spark, rows, TURN_SCHEMA)
    sizes_df = format_conversations(turns_df).select(
        "conv_id", "part", size(ChatTemplate().parse(col("formatted")))
    )
    assert_same_rows(
        sizes_df, [(1, 0, 1024), (1, 1, 1024), (1, 2, 452), (2, 0, 1024), (2, 1, 76)]
    )
    assert_same_rows(
        digest_conversations(turns_df).drop("formatted_chars"), reference_digests(rows)
    )


def test_digests_are_independent_of_part_size(spark):
    parts_df = format_conversations(
        table(spark, make_edge_case_turns(), TURN_SCHEMA), turns_per_part=3
    )
    digests_df = digest_multipart_conversations(parts_df, ChatTemplate())
    assert_same_rows(
        digests_df.drop("formatted_chars"), reference_digests(make_edge_case_turns())
    )
    lengths_df = parts_df.groupBy("conv_id").agg(F.sum(length("formatted")))
    assert_same_rows(digests_df.select("conv_id", "formatted_chars"), lengths_df)


def test_digests_match_reference_for_mixed_long_and_short_conversations(spark):
    rows = [
        *make_edge_case_turns(),
        *((None, turn, "assistant", f"é{turn}") for turn in range(1_100)),
    ]
    digests_df = digest_conversations(
        table(spark, rows, TURN_SCHEMA).withColumn("count", lit(0))
    )
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(table(spark, [], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize("marker", ["", "|", "<s>x", "a<b", "\\n", "[TEXT]"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(InputError):
        ChatTemplate(next_text=marker)
