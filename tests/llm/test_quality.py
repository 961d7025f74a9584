from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tests.llm.support import documents, random_words, table
from tests.support import sorted_tuples

# Corruptions used to generate synthetic low-quality documents.
TEXT_CORRUPTIONS = [
    " | ".join,
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:4] * 30),
    "$$ ".join,
]


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows, "text statistics label")


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        words, is_good = random_words(rng, rng.randint(30, 300)), doc_id % 4 != 0
        sentences = (
            " ".join(words[start : start + 9]).capitalize() + "."
            for start in range(0, len(words), 9)
        )
        rows.append(
            (
                doc_id,
                " ".join(sentences) if is_good else rng.choice(TEXT_CORRUPTIONS)(words),
                int(is_good),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    ignored_labels = [(None, 0), (500, None), (501, 7), (9999, 0), (1, 1)]
    labels_df = labels(
        spark,
        [(doc_id, quality) for doc_id, _, quality in corpus[:400]] + ignored_labels,
    )
    return fit_quality_model(
        documents(spark, [row[:2] for row in corpus], "quality label fold"), labels_df
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus, model):
    scored = np.array(
        sorted_tuples(
            score_quality(documents(spark, [row[:2] for row in corpus[400:]]), model)
        )
    )
    y_true = np.array([quality for _, _, quality in corpus[400:]])
    assert (scored[:, 2] == y_true).mean() >= 0.98 and (
        (scored[:, 1] - y_true) ** 2
    ).mean() < 0.02


def test_weights_satisfy_ridge_normal_equations(spark, corpus, model):
    docs_df = documents(spark, [row[:2] for row in corpus[:400]])
    design = model.features(
        np.array(
            [
                row[1]
                for row in sorted_tuples(
                    docs_df.select("doc_id", document_statistics(docs_df.text))
                )
            ]
        )
    )
    y_centred = np.array([quality for _, _, quality in corpus[:400]]) - 0.75
    np.testing.assert_allclose(
        design.T @ (y_centred - design @ model.weights), 0.3 * model.weights, atol=1e-9
    )


def test_features_approximate_gaussian_kernel(model):
    points = np.random.default_rng(1).normal(size=(40, len(STATISTICS))).clip(-3, 3)
    features = model.features(model.features.centre + points * model.features.spread)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 4.0**2))
    assert np.abs(features @ features.T - kernel).mean() < 0.07


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, probabilities = fit_isotonic_curve(
        [(0.0, 0, 2), (0.2, 1, 1), (0.6, 1, 3), (0.9, 4, 4)]
    )
    assert knots == pytest.approx([0, 0.5, 0.9]) and probabilities == pytest.approx(
        [0, 0.5, 1]
    )


def test_document_statistics_for_short_text(spark):
    values = (
        spark.range(1)
        .select(document_statistics(F.lit("Äb 1 #\nÄb 1 #\n\nlonger.")))
        .first()[0]
    )
    char_ratios = np.array([2, 8, 2, 7, 1, 2]) / 22
    assert values == pytest.approx(
        [
            *char_ratios,
            *np.log1p([7, 15 / 7, 7 / 3]),
            6 / 7,
            4 / 7,
            2 / 7,
            1 / 7,
            1 / 3,
            1 / 3,
        ]
    )


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "😀\x00"), (3, "word " * 200_000)]
    scores = [
        score
        for _, score, _ in sorted_tuples(
            score_quality(documents(spark, rows, "score predicted"), model)
        )
    ]
    assert (
        len(scores) == 5
        and len(set(scores[:3])) == 1
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize(
    ("texts", "known", "score"),
    [([], [], 0.5), (["a"], [], 0.5), (["a", None], [0, 0], 0.0)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, texts, known, score):
    constant_model = fit_quality_model(
        documents(spark, enumerate(texts)), labels(spark, enumerate(known))
    )
    expected = [(doc_id, score, int(score >= 0.5)) for doc_id in range(len(texts))]
    assert (
        sorted_tuples(score_quality(documents(spark, enumerate(texts)), constant_model))
        == expected
    )
