"""Tests for chat formatting and deduplication. All chat turns here are synthetic."""

from random import Random

import pytest

from tests.llm.support import read_sample_rows, table
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tonearm.llm.chats import ChatTemplate, format_chats, deduplicate_conversations
from tonearm.llm.queries import formatted_chats

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(opening="", separator=": ", closing=".", spacing=" ")


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_removes_duplicate_and_prefix_conversations(
    spark, without_broadcasts, turns_per_part
):
    rng = Random(0)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {
        conv_id: rng.choices(messages, k=rng.randint(1, 6)) for conv_id in range(300)
    }
    expected = [
        (conv_id,)
        for conv_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat and (other != chat or other_id < conv_id)
            for other_id, other in chats.items()
        )
    ]
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(turns)
    assert_same_rows(
        deduplicate_conversations(table(spark, turns, TURNS_SCHEMA), turns_per_part),
        expected,
    )


def test_query_renders_chatml_without_python_udfs(spark, sample_dir):
    turns = sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    )
    chats = formatted_chats(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        chats
    ) and "Arrow" not in get_physical_plan(chats)
    for conv_id, part, n_turns, text, spans in (actual := collect_rows(chats)):
        conv_turns = [row for row in turns if row["conv_id"] == conv_id]
        assert (part, n_turns) == (0, len(conv_turns))
        assert text == "".join(
            f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
            for row in conv_turns
        )
        responses = [
            row["text"] + "<|im_end|>"
            for row in conv_turns
            if row["role"] == "assistant"
        ]
        assert [text[span["start"] : span["stop"]] for span in spans] == responses
    assert len(actual) > 50


def test_edge_case_rows(spark):
    turns = [
        (1, 10, "user", "🙂"),
        (1, 10, "user", "🙂"),
        (1, 10, "assistant", None),
        (1, None, None, "hi"),
        (2, 0, "unknown", "hi"),
        (2, 1, "assistant", ""),
        (3, 0, "user", "long " * 200_000),
        (None, 0, "user", "lost"),
    ]
    expected = [
        (1, 0, 3, "unknown: hi. assistant: . user: 🙂. ", [{"start": 24, "stop": 25}]),
        (3, 0, 1, f"user: {'long ' * 200_000}. ", []),
    ]
    assert_same_rows(
        format_chats(table(spark, turns, TURNS_SCHEMA), PLAIN_TEMPLATE), expected
    )


def test_long_conversation_is_split_into_parts(spark):
    turns = table(
        spark, [(1, turn, "user", str(turn)) for turn in range(25)], TURNS_SCHEMA
    )
    parts = sorted(collect_rows(format_chats(turns, PLAIN_TEMPLATE, turns_per_part=10)))
    assert [row[1:3] for row in parts] == [(0, 10), (1, 10), (2, 5)]
    assert "".join(row[3] for row in parts) == "".join(
        f"user: {turn}. " for turn in range(25)
    )


def test_empty_input(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).count() == 0
