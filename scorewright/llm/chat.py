"""Convert conversations to training examples: one per assistant turn, with a loss mask covering only that reply.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. To prevent special
token injection, ``<|`` in the text is escaped with a backslash between the two characters, and roles are URL-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.literals import build_struct
from scorewright.session import shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

_ASSISTANT_PREFIX = f"{TURN_START}{ASSISTANT}\n"


def expand_conversations(
    turns: DataFrame, keep_unanswered: bool = False, examples_per_slice: int = 32
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` of the reply and all preceding turns, and the
    loss mask ``[loss_start, loss_end)``: zero-based code point offsets covering only the reply's text.
    ``is_whole`` marks an example that contains all turns. With ``keep_unanswered``, a conversation that does not end
    in a reply also gets one, with an empty mask, so no turn is lost. A conversation must therefore fit in one row.
    Output size is quadratic in its length, so long ones are split across tasks in slices of ``examples_per_slice``.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, then by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Nothing is
    truncated, other columns are ignored, and empty input produces no examples.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(build_struct(turn=F.col("turn"), role=role, text=text))
    )
    conversations = turns.groupBy("conv_id").agg(
        F.transform(sorted_turns, _format_turn).alias("blocks")
    )

    def is_example_end(num_turns: Column) -> Column:
        keep_full_conversation = F.lit(keep_unanswered) & (
            num_turns == F.size("blocks")
        )
        return (
            F.element_at("blocks", num_turns).startswith(_ASSISTANT_PREFIX)
            | keep_full_conversation
        )

    with_ends = conversations.withColumn(
        "ends", F.filter(F.sequence(F.lit(1), F.size("blocks")), is_example_end)
    )
    is_long = F.size("blocks") > examples_per_slice
    slice_starts = F.sequence(
        F.lit(1), F.greatest(F.size("ends"), F.lit(1)), F.lit(examples_per_slice)
    )
    conversation_slices = (
        with_ends.filter(is_long)
        .withColumn("first", F.explode(slice_starts))
        # Set the partition count explicitly, or AQE would coalesce the slices back into a single task.
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "first")
        .select(
            "conv_id",
            "blocks",
            F.slice("ends", F.col("first"), examples_per_slice).alias("ends"),
        )
    )
    return _build_examples(with_ends.filter(~is_long)).unionByName(
        _build_examples(conversation_slices)
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.url_encode(turn["role"]),
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(TURN_END),
    )


def _build_examples(conversations: DataFrame) -> DataFrame:
    last_turn = F.element_at("blocks", F.col("n_turns"))
    reply_length = F.when(
        last_turn.startswith(_ASSISTANT_PREFIX),
        F.length(last_turn) - len(_ASSISTANT_PREFIX + TURN_END),
    ).otherwise(0)
    return (
        conversations.withColumn("n_turns", F.explode("ends"))
        .withColumn("text", F.array_join(F.slice("blocks", 1, F.col("n_turns")), ""))
        .withColumn("loss_end", F.length("text") - len(TURN_END))
        .withColumns(
            {
                "loss_start": F.col("loss_end") - reply_length,
                "is_whole": F.col("n_turns") == F.size("blocks"),
            }
        )
        .select("conv_id", "n_turns", "text", "loss_start", "loss_end", "is_whole")
    )


def escape(text: Column) -> Column:
    """Insert a backslash where ``<`` and ``|`` are separated by zero or more backslashes. Other text is unchanged."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse an example's text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(block: Column) -> Column:
        parts = F.split(F.left(block, F.length(block) - len(TURN_END)), "\n", 2)
        return build_struct(role=F.url_decode(parts[0]), text=unescape(parts[1]))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_trainable_text(
    formatted: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring(formatted, loss_start + 1, loss_end - loss_start))
