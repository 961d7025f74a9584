"""Document quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the ridge fit needs only the
fixed-size normal equations, which are summed across partitions. The equations are accumulated per fold so that
isotonic calibration can use an out-of-fold prediction for each labelled document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import limit_arrow_batches, save
from scorewright.storage import scratch_scope

CHARACTER_CLASSES = (
    "upper_case",
    "other_letter",
    "digit",
    "white_space",
    "punctuation",
    "symbol",
)
STATISTICS = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

_ROWS_PER_TASK = 20_000
# Clip outliers to this many standard deviations so that they resemble the nearest labelled documents.
_CLIP = 4.0
# Number of calibration bins per unit of ridge score, over the range -1 to 2.
_CALIBRATION_GRID_SIZE = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel on the standardised statistics."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        standardised = np.clip((statistics - self.centre) / self.spread, -_CLIP, _CLIP)
        return np.sqrt(2 / len(self.phases)) * np.cos(
            standardised @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``knots`` and ``probabilities`` define its piecewise linear calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null is treated as empty, and text is never truncated."""
        char_classes = _build_character_class_table()

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.prior
                + self.features(_compute_batch_statistics(texts, char_classes))
                @ self.weights
            )
            # Round off floating-point noise in the matrix product, which depends on a row's position in its batch.
            return pa.array(
                np.interp(raw_scores.round(9), self.knots, self.probabilities)
            )

        return predict_quality(text.cast("binary"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for each row, based only on its text."""
    scored = documents.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.3,
    folds: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The statistics are standardised over all documents, and ``bandwidth`` is in standardised units. Null ids, null
    or invalid labels, labels with no matching document and extra columns are ignored. Multiple labels for one id
    are averaged, and documents are not deduplicated. If all labels are equal, every text gets that label as its
    score. If there are no labels, every text scores 0.5.
    """
    if folds < 2 or min(n_features, bandwidth, ridge) <= 0:
        raise ValueError(
            "at least two folds are needed, and the other settings must be positive"
        )
    limit_arrow_batches(documents.sparkSession)
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    with scratch_scope():
        doc_stats = save(
            documents.select(
                "doc_id", document_statistics(F.col("text")).alias("statistics")
            )
        )
        features = _sample_fourier_features(doc_stats, n_features, bandwidth, seed)
        # Assign duplicates to the same fold to avoid leakage into the out-of-fold scores used for calibration.
        fold = F.pmod(F.xxhash64("statistics"), F.lit(folds)).alias("fold")
        examples = save(
            doc_stats.join(mean_labels.hint("merge"), "doc_id").select(
                "statistics", "label", fold
            )
        )
        n_examples, prior = examples.agg(F.count("*"), F.avg("label")).first()
        if not n_examples:
            return QualityModel(
                features, 0.5, np.zeros(n_features), np.array([0.5]), np.array([0.5])
            )

        examples = examples.coalesce(math.ceil(n_examples / _ROWS_PER_TASK))
        fold_equations = _build_normal_equations(examples, features, prior, folds)
        total_equations = fold_equations.sum(axis=0)
        oof_weights = np.array(
            [
                _solve_ridge(total_equations - held_out, ridge)
                for held_out in fold_equations
            ]
        )
        curve = fit_isotonic_curve(
            _bin_out_of_fold_scores(examples, features, prior, oof_weights)
        )
        return QualityModel(
            features, prior, _solve_ridge(total_equations, ridge), *curve
        )


def document_statistics(text: Column) -> Column:
    """Compute the statistics listed in ``STATISTICS`` as an array column."""
    char_classes = _build_character_class_table()

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_compute_batch_statistics(texts, char_classes)), pa.list_(pa.float64())
        )

    return compute_statistics(text.cast("binary"))


def _build_character_class_table() -> np.ndarray:
    """Map each 16-bit code point to its index in ``CHARACTER_CLASSES``. Higher code points count as symbols."""
    predicates = (
        str.isupper,
        str.isalpha,
        str.isdigit,
        str.isspace,
        ".,;:?'\"()-".__contains__,
    )
    characters = map(chr, range(1 << 16))
    return np.array(
        [
            [*(pred(char) for pred in predicates), True].index(True)
            for char in characters
        ],
        np.uint8,
    )


def _compute_batch_statistics(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    rows = [
        _compute_text_statistics(
            (text.as_py() or b"").decode(errors="replace"), char_classes
        )
        for text in texts
    ]
    return np.array(rows).reshape(-1, len(STATISTICS))


def _compute_text_statistics(text: str, char_classes: np.ndarray) -> list[float]:
    class_ids = char_classes.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    return [
        *np.bincount(class_ids, minlength=len(CHARACTER_CLASSES)) / max(len(text), 1),
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / n_words),
        math.log1p(len(words) / n_lines),
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in '.?!"' for line in lines) / n_lines,
    ]


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _sample_fourier_features(
    doc_stats: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = doc_stats.agg(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(scale=1 / bandwidth, size=(len(STATISTICS), n_features))
    return FourierFeatures(
        mean,
        np.maximum(stddev, 1e-3),
        frequencies,
        rng.uniform(0, 2 * np.pi, n_features),
    )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float, folds: int
) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` per fold, for features ``X`` and centred labels ``y``."""
    shape = folds, len(features.phases), len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [
                    features(_to_matrix(batch["statistics"])),
                    batch["label"].to_numpy() - prior,
                ]
            )
            for fold in range(folds):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = examples.mapInArrow(sum_partition, "cell long, value double").groupBy(
        "cell"
    )
    totals = cells.agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    return totals["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _bin_out_of_fold_scores(
    examples: DataFrame, features: FourierFeatures, prior: float, weights: np.ndarray
) -> list[tuple]:
    """Bin the out-of-fold scores on the calibration grid and return (score, label sum, count) for each bin."""

    @F.arrow_udf("double")
    def compute_binned_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        raw_scores = prior + (
            features(_to_matrix(statistics)) * weights[fold.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.rint(raw_scores.clip(-1, 2) * _CALIBRATION_GRID_SIZE)
            / _CALIBRATION_GRID_SIZE
        )

    binned = examples.select(
        compute_binned_score("statistics", "fold").alias("score"), "label"
    )
    return sorted(binned.groupBy("score").agg(F.sum("label"), F.count("*")).collect())


def fit_isotonic_curve(bins: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in ascending (score, label sum, count) bins; return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for score, positives, count in bins:
        pool = np.array([score * count, positives, count], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    scores, positives, counts = np.transpose(pools)
    return scores / counts, positives / counts
