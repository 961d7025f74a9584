"""Tests for conversation expansion. All turns, including the adversarial ones, are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scorewright.llm.chat import (
    TURN_START,
    expand_conversations,
    parse_turns,
    extract_trainable_text,
)
from tests.llm.support import table
from tests.support import sorted_tuples


def turns(spark, rows):
    return table(
        spark,
        "conv_id long, turn long, role string, text string",
        rows,
        "blocks ends n_turns first",
    )


def parse_examples(examples_df):
    text = F.col("text")
    reply = extract_trainable_text(text, F.col("loss_start"), F.col("loss_end"))
    rows = sorted_tuples(
        examples_df.select("conv_id", "n_turns", parse_turns(text), reply)
    )
    return [
        (conv_id, list(map(tuple, parsed)), reply) for conv_id, _, parsed, reply in rows
    ]


def test_each_reply_is_an_example_with_all_earlier_turns(spark):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 4, "user", "?"),
    ]
    first = (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    second = first + "<|im_start|>assistant\nBye<|im_end|>\n"
    assert sorted_tuples(expand_conversations(turns(spark, rows))) == [
        (1, 2, first, first.index("Hello"), first.index("Hello") + 5, False),
        (1, 3, second, second.index("Bye"), second.index("Bye") + 3, False),
    ]


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    rng = random.Random(1)
    parts = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
    ]
    payloads = [
        "".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(300)
    ] + ["<" + "\\" * 99_999]
    chats = [[(text + "!", text), ("assistant", text)] for text in payloads]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    examples_df = expand_conversations(turns(spark, rows))
    assert parse_examples(examples_df) == list(zip(range(len(chats)), chats, payloads))
    assert all(
        text.count(TURN_START) == 2 and text.count("<|") == 4
        for text, in sorted_tuples(examples_df, "text")
    )


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (None, 0, "user", "alone"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, None, None, None),
    ]
    rows += [(1, 1, "assistant", "twice")] * 2 + [(2, 0, "assistant", None)]
    ordered_turns = [
        ("", ""),
        ("assistant", "twice"),
        ("assistant", "twice"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert parse_examples(
        expand_conversations(turns(spark, rows), keep_unanswered=True)
    ) == [
        (None, [("user", "alone")], ""),
        (1, ordered_turns[:2], "twice"),
        (1, ordered_turns[:3], "twice"),
        (1, ordered_turns, ""),
        (2, [("assistant", "")], ""),
    ]


def test_long_conversation_is_expanded_across_partitions(spark):
    chat = [(["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(60)]
    rows = [(1, turn, *msg) for turn, msg in enumerate(chat)] + [
        (2, turn, "user", "hello?") for turn in range(9)
    ]
    examples_df = expand_conversations(turns(spark, rows), examples_per_slice=4)
    assert parse_examples(examples_df) == [
        (1, chat[:end], f"turn {end - 1}") for end in range(2, 61, 2)
    ]
    assert len(set(sorted_tuples(examples_df.select(F.spark_partition_id())))) > 2


def test_empty_input_returns_no_examples(spark):
    assert expand_conversations(turns(spark, []), keep_unanswered=True).count() == 0
