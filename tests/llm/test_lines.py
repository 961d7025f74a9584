from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scorewright.llm.lines import deduplicate_lines, duplicate_lines, edit_distance
from tests.llm.support import documents, random_words, table
from tests.support import sorted_tuples


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1), 4)
    return words or ["ba"]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [random_words(rng, rng.randint(2, 14), 6) for _ in range(30)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
        for _ in range(300)
    ]

    def find_first_match(index):
        for earlier in range(index):
            max_distance = (
                max_edits if min(len(lines[index]), len(lines[earlier])) >= 5 else 0
            )
            if (distance := levenshtein(lines[index], lines[earlier])) <= max_distance:
                return *divmod(index, 6), *divmod(earlier, 6), distance

    rows = [
        (doc_id, "\n".join(map(" ".join, lines[6 * doc_id :][:6])))
        for doc_id in range(50)
    ]
    position_cols = [
        f"{side}.{field}"
        for side in ("place", "earlier")
        for field in ("document.doc_id", "line_no")
    ]
    actual = sorted_tuples(
        duplicate_lines(documents(spark, rows[::-1]), max_edits),
        *position_cols,
        "distance",
    )
    expected = [match for index in range(300) if (match := find_first_match(index))]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert {row for row in actual if row[4]} <= set(expected) and max(
        row[4] for row in actual
    ) == max_edits


def test_banded_edit_distance_matches_capped_levenshtein(spark):
    rng = random.Random(1)
    lines = [random_words(rng, rng.randint(1, 8), 3) for _ in range(500)]
    pairs_df = table(
        spark,
        "a array<string>, b array<string>",
        [(line, apply_random_edits(rng, line, 4)) for line in lines],
    )
    rows = pairs_df.select(
        "a", "b", *(edit_distance(F.col("a"), F.col("b"), bound) for bound in range(3))
    ).collect()
    assert all(
        actual == [min(levenshtein(a, b), bound + 1) for bound in range(3)]
        for a, b, *actual in rows
    )


def test_handles_edge_case_rows(spark):
    long_line = " ".join(random_words(random.Random(1), 30_000))
    cases = [
        (
            None,
            "no id\n\nposted by ann on monday",
            "no id\n\nposted by ann on monday",
            0,
            0,
        ),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (
            3,
            "posted by bob on monday\n\n no  id\r\nno way\nno way\n",
            "\nno way\n",
            2,
            1,
        ),
        (4, "twice\nno id", "twice", 1, 0),
        (4, "twice\nno id", "twice", 1, 0),
        (5, long_line, long_line, 0, 0),
        (6, f"{long_line} more", "", 0, 1),
        (7, f"more {long_line} yet again", f"more {long_line} yet again", 0, 0),
    ]
    deduped_df = deduplicate_lines(
        documents(
            spark, [case[:2] for case in cases], "row document lines n_near_removed"
        )
    )
    assert sorted_tuples(
        deduped_df,
        "doc_id",
        "text",
        "n_exact_removed",
        "n_near_removed",
        "row",
        "lines",
    ) == [(doc_id, *expected, "x", "x") for doc_id, _, *expected in cases]


def test_keeps_first_line_of_large_near_duplicate_group(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('you are visitor number ', id, ' today') AS text"
    )
    assert sorted_tuples(deduplicate_lines(docs_df).filter("text != ''"), "doc_id") == [
        (0,)
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
