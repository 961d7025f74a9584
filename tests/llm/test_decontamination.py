"""Tests for benchmark decontamination. All questions are synthetic and do not come from a real benchmark."""

from __future__ import annotations

import random

import pytest

from scorewright.llm.decontamination import find_leaks, flag_contamination
from tests.llm.support import documents, random_words, table
from tests.support import sorted_tuples

QUESTION = (
    "{0} buys {2} {4} of apples at the market and gives {3} {4} to {1}. "
    "If the apples cost {5} each, how much of the {2} {4} does {0} still have to carry home?"
)
ORIGINAL = QUESTION.format("Ann", "Bob", "12", "5", "kg", "$3")
SHORT = "what is the name of the largest made up moon"
ITEMS = [
    (9, ORIGINAL),
    (7, ORIGINAL),
    (7, ORIGINAL),
    (8, SHORT),
    (3, "why not"),
    (4, None),
    (5, ""),
    (6, "1 2 3 " * 9),
]

# Case name -> (text, ID of the leaked item, whether it is a template-only match).
CASES = {
    "verbatim": (f"Homework.\n{ORIGINAL}\nGood luck!", 7, False),
    "upper case": (ORIGINAL.upper(), 7, False),
    "title case and other spacing": (ORIGINAL.title().replace(" ", " -\n"), 7, False),
    "thirteen tokens": (" ".join(ORIGINAL.split()[2:15]), 7, False),
    "twelve tokens": (" ".join(ORIGINAL.split()[2:14]), None, False),
    "new parameters": (
        QUESTION.format("Zoë", "Kim", "1,200.5", "Seven", "pounds", "€40"),
        7,
        True,
    ),
    "short item": (f"so {SHORT}, they asked", 8, False),
    "part of a short item": (SHORT[5:], None, False),
    "tiny item alone": ("Why not?", 3, False),
    "tiny item inside": ("why not take the long way round the lake today", None, False),
    "only numbers": ("4 5 6 " * 20, None, False),
    "at the end of a long text": (
        " ".join(random_words(random.Random(1), 60_000)) + " " + ORIGINAL,
        7,
        False,
    ),
    "one huge token": ("1," * 100_000, None, False),
    "one huge name": ("Ba " * 100_000, None, False),
    "one huge number": ("ten " * 100_000, None, False),
    "null": (None, None, False),
    "empty": ("", None, False),
    "no tokens": ("?!", None, False),
}


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows, "doc_id key template")


def test_flags_only_contaminated_documents(spark):
    rows = [(index, text) for index, (text, _, _) in enumerate(CASES.values())]
    docs_df = documents(
        spark, [*rows, rows[0], (None, SHORT)], "item_id contaminated key values"
    )
    actual = sorted_tuples(flag_contamination(docs_df, benchmark(spark, ITEMS)))

    assert actual[:2] == [(None, True, False, 8), (0, True, False, 7)]
    flags = {name: row[1:] for name, row in zip(CASES, actual[2:], strict=True)}
    assert flags == {
        name: (item is not None, template_only, item)
        for name, (_, item, template_only) in CASES.items()
    }


def test_template_match_requires_consistent_slot_values(spark):
    template = "{} hands over {} coins and {} then returns {} of them so that {} is left with {} in all"
    variants = [
        ("Kim", 4, "Lee", 1, "Kim", 4),
        ("Kim", 4, "Lee", 4, "Kim", 4),
        ("Kim", 4, "Lee", 1, "Lee", 4),
        ("Kim", 4, "Lee", 1, "Kim", 5),
        ("Kim", 4, "Kim", 1, "Kim", 4),
    ]
    docs_df = documents(
        spark,
        [
            (i, "once more " + template.format(*values))
            for i, values in enumerate(variants)
        ],
    )
    leaks_df = find_leaks(
        docs_df,
        benchmark(spark, [(None, template.format("Ann", 9, "Bob", 2, "Ann", 9))]),
    )
    assert sorted_tuples(leaks_df) == [
        (doc_id, None, True, 2, len(template.split())) for doc_id in (0, 1)
    ]


def test_template_match_supports_multi_word_slot_values(spark):
    template = "{} pays {} for {} boxes. If {} takes {} of them, how many does {} keep?"
    leaked = [
        (
            "Mary Jane",
            "twenty-five euros",
            "one hundred and six",
            "Dr. Jean-Luc Roy",
            "forty two",
            "Mary Jane",
        ),
        ("Kim Lee", "£2.5 million", "3 thousand", "Sam Lee", "Seventy-One", "Kim Lee"),
        ("Homework Kim", "4 €", "sixty-six", "Mrs. Lee", "thirty-one", "Kim"),
    ]
    inconsistent = [
        ("Mary Jane", "$4", "9", "Sam Lee", "2", "Sam Lee"),
        ("Mary Jane", "$4", "9", "Mary Jane", "2", "Mary Jane"),
    ]
    docs_df = documents(
        spark, enumerate(template.format(*values) for values in leaked + inconsistent)
    )
    originals = [
        ("Ann", "$3", "12", "Bob", "5", "Ann"),
        ("Jo Ray", "six hundred yen", "8", "Al Ray", "1", "Jo Ray"),
    ]
    for original_values in originals:
        leaks_df = find_leaks(
            docs_df, benchmark(spark, [(1, template.format(*original_values))])
        )
        assert sorted_tuples(leaks_df) == [
            (doc_id, 1, True, 0, 18) for doc_id in range(len(leaked))
        ]


def test_literal_match_tokenizes_multi_word_slots_per_word(spark):
    item = (
        "Dr. Mary Jane Roy-Lee sold one hundred and twenty-five pears for $2.5 million"
    )
    docs_df = documents(
        spark,
        enumerate([item.upper(), item.lower(), item.title(), item.replace(" ", "\t")]),
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, [(1, item)])).filter(
        "NOT is_template"
    )
    assert sorted_tuples(leaks_df, "doc_id", "n_tokens") == [
        (doc_id, 16) for doc_id in range(4)
    ]


@pytest.mark.parametrize("window", [3, 6])
def test_literal_overlaps_match_brute_force(spark, window):
    rng = random.Random(2)
    items, texts = (
        [random_words(rng, size, 4) for _ in range(count)]
        for size, count in ((20, 6), (40, 80))
    )

    def count_matched_tokens(text, item, offset):
        positions = range(max(-offset, 0), len(item) - window + 1)
        starts = [
            pos
            for pos in positions
            if text[pos + offset :][:window] == item[pos:][:window]
        ]
        return len({start + step for start in starts for step in range(window)})

    expected = [
        (doc_id, item_id, count)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for offset in range(-20, 40)
        if (count := count_matched_tokens(text, item, offset)) >= 8
    ]
    input_dfs = documents(spark, enumerate(map(" ".join, texts))), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    leaks_df = find_leaks(*input_dfs, window=window, min_tokens=8).filter(
        "NOT is_template"
    )
    assert expected and sorted_tuples(
        leaks_df, "doc_id", "item_id", "n_tokens"
    ) == sorted(expected)


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), ([(1, ORIGINAL)], [])])
def test_handles_empty_inputs(spark, rows, items):
    flagged_df = flag_contamination(documents(spark, rows), benchmark(spark, items))
    assert sorted_tuples(flagged_df) == [
        (doc_id, False, False, None) for doc_id, _ in rows
    ]
