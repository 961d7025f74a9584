from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from scorewright.llm import stages
from scorewright.llm.piece_models import read_piece_model
from scorewright.llm.pieces import decode_ids
from scorewright.llm.tables import DOCUMENT_COLUMNS, read_table
from tests.llm.support import table
from tests.support import data_dir, sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = " ".join(f"w{index}" for index in range(40_000))
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "no id", "en", "a", 5),
    (1, "", "en", None, 0),
    (2, "the same row\ntwice", None, "a", None),
    (2, "the same row\ntwice", None, "a", None),
    (3, "the same row\ntwice", "en", "a", 18),
    (4, "twice\nand more", "en", "a", 14),
    (5, LONG_TEXT, "en", "a", len(LONG_TEXT)),
]


def apply(spark, stage, rows):
    return stage(
        spark,
        table(spark, SCHEMA, rows, "key row score n_near_removed ids"),
        data_dir("sf0.001"),
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_empty_input_returns_empty_output(spark, name, stage):
    result = apply(spark, stage, [])
    assert result.count() == 0 and (
        name == STAGES[-1][0] or tuple(result.columns) == DOCUMENT_COLUMNS
    )


def test_quality_filter_keeps_edge_case_rows_when_all_labels_are_positive(spark):
    assert (
        sorted_tuples(apply(spark, stages.keep_good_documents, EDGE_CASE_ROWS))
        == EDGE_CASE_ROWS
    )


def test_line_deduplication_removes_duplicates_and_drops_emptied_documents(spark):
    assert sorted_tuples(
        apply(spark, stages.remove_repeated_lines, EDGE_CASE_ROWS)
    ) == [*EDGE_CASE_ROWS[:5], (4, "and more", "en", "a", 8), EDGE_CASE_ROWS[7]]


def test_deduplication_keeps_one_row_per_group(spark):
    assert sorted_tuples(
        apply(spark, stages.keep_one_of_each_group, EDGE_CASE_ROWS)
    ) == [EDGE_CASE_ROWS[i] for i in (0, 1, 3, 6, 7)]


def test_decontamination_drops_only_contaminated_rows_when_ids_are_shared(spark):
    benchmark_text = read_table(spark, data_dir("sf0.001"), "benchmark").first().text
    contaminated_rows = [
        (doc_id, f"Look: {benchmark_text}", "en", "a", None) for doc_id in (None, 2, 9)
    ]
    assert (
        sorted_tuples(
            apply(
                spark, stages.remove_benchmark_leaks, EDGE_CASE_ROWS + contaminated_rows
            )
        )
        == EDGE_CASE_ROWS
    )


def test_every_row_is_tokenised(spark):
    assert sorted_tuples(
        apply(spark, stages.tokenise, EDGE_CASE_ROWS), "doc_id", "round_trip"
    ) == [(row[0], True) for row in EDGE_CASE_ROWS]


def test_pipeline_output_is_filtered_deduplicated_and_decontaminated(spark):
    source_dir = data_dir("sf0.01")
    output_texts = dict(
        run(spark, source_dir)
        .select("doc_id", decode_ids(F.col("ids"), read_piece_model()))
        .collect()
    )
    input_texts = dict(
        sorted_tuples(read_table(spark, source_dir, "documents"), "doc_id", "text")
    )
    quality = dict(
        sorted_tuples(read_table(spark, source_dir, "labels"), "doc_id", "quality")
    )

    def get_retention_rate(label):
        ids = [doc_id for doc_id in quality if quality[doc_id] == label]
        return sum(doc_id in output_texts for doc_id in ids) / len(ids)

    assert get_retention_rate(0) < 0.1 and get_retention_rate(1) > 0.8
    lines = [
        line
        for text in output_texts.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert all(
        set(text.split("\n")) <= set(input_texts[doc_id].split("\n"))
        for doc_id, text in output_texts.items()
    )
    benchmark_texts = [
        text
        for text, in sorted_tuples(read_table(spark, source_dir, "benchmark"), "text")
    ]
    input_corpus, output_corpus = (
        "\n".join(texts.values()) for texts in (input_texts, output_texts)
    )
    assert any(text in input_corpus for text in benchmark_texts) and not any(
        text in output_corpus for text in benchmark_texts
    )
