"""Fit, save and load a Katz backoff trigram model.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count. An unseen n-gram
gets its lower-order probability times a backoff weight, which normalises each context's distribution.
Out-of-vocabulary words are treated as a single event that receives the mass discounted from the unigrams.

Trigrams are sharded by their last two words, so bigram counts can be aggregated within a shard. Bigrams of very
frequent words would cause skew, so their trigrams are also sharded by the first word, and their counts are kept in a
fixed-size table available to every task.

N-gram columns are stored in reverse word order: ``w3, w2, w1`` for the trigram ``w1 w2 w3``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.katz.blocks import Columns, read_blocks, save_blocks
from scorewright.llm.katz.corpus import (
    END,
    START,
    UNKNOWN,
    Corpus,
    compute_frequency_classes,
    build_trigrams,
)
from scorewright.llm.katz.exchange import FAN_OUT, Sharding, sum_into_shards
from scorewright.llm.katz.grams import (
    count_ngrams,
    hash_shards,
    mark_group_starts,
    sum_by_ngram,
)
from scorewright.llm.tables import ZSTD, save

# A bigram is frequent if both ids are below this threshold. Any other occurs less than once per this many tokens.
FREQUENT_IDS = 512
# Discount for counts above the Good-Turing cutoff, so that no context gives an unseen word zero probability.
MIN_DISCOUNT = 0.01
# Discount used when the corpus is too small or too irregular for a Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5


@dataclass(frozen=True)
class Parameters:
    """Model parameters that are small enough to send to every task."""

    shards: int
    fan_out: int
    n_tokens: int
    n_documents: int
    # Word counts, run-length encoded as the first id and the count of each frequency class.
    first_ids: np.ndarray
    class_counts: np.ndarray
    # Counts of the frequent bigrams, indexed by w2 * FREQUENT_IDS + w1.
    frequent_pairs: np.ndarray | None = None
    # Amount subtracted from a count, indexed by [order - 1, count]. The last column covers all larger counts.
    discounts: np.ndarray | None = None

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's count, which is also its context count. ``START`` counts once per document."""
        return self.class_counts[self.first_ids.searchsorted(ids, side="right") - 1]

    def trigram_shards(self, trigrams: Columns) -> np.ndarray:
        w3, w2, w1 = trigrams
        return hash_shards([w3, w2, w1 * _is_frequent(w3, w2)], self.shards)

    def trigram_sharding(self) -> Sharding:
        return Sharding(3, self.shards, self.trigram_shards, self.fan_out)

    def context_sharding(self) -> Sharding:
        return Sharding(
            2, self.shards, partial(hash_shards, shards=self.shards), self.fan_out
        )

    def pair_counts(
        self, w2: np.ndarray, w1: np.ndarray, shard_counts: np.ndarray
    ) -> np.ndarray:
        """Return global bigram counts from per-shard counts, which are incomplete for frequent bigrams."""
        counts = shard_counts.copy()
        is_frequent = _is_frequent(w2, w1)
        counts[is_frequent] = self.frequent_pairs[
            w2[is_frequent] * FREQUENT_IDS + w1[is_frequent]
        ]
        return counts

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.discounts[order - 1].take(counts, mode="clip")

    def unknown_probability(self) -> float:
        class_sizes = np.diff(self.first_ids)[2:]
        total_discount = class_sizes @ self.discounts[0].take(
            self.class_counts[2:-1], mode="clip"
        )
        return total_discount / self.n_tokens if self.n_tokens else 1.0


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model backed by stored tables."""

    parameters: Parameters
    vocabulary: DataFrame
    # One block per shard: sorted trigrams and their counts.
    counts: DataFrame
    # One block per shard: sorted contexts and their weights. One-word contexts use ``UNKNOWN`` as the earlier word.
    backoffs: DataFrame


def fit_model(
    corpus: Corpus,
    path: str,
    max_discounted: int = 5,
    shard_tokens: int = 1_000_000,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Fit a model on the training documents of a corpus with its own vocabulary, and save it to a new directory.

    Good-Turing discounting applies to counts up to ``max_discounted``. There is one shard per ``shard_tokens``
    training tokens; neither the shard size nor the shuffle ``fan_out`` affects scores. Without training documents,
    the model has an empty vocabulary and assigns probability one to every text.
    """
    if min(max_discounted, shard_tokens) < 1 or fan_out < 2:
        raise ValueError("the settings must be positive, and the fan-out at least 2")
    spark = corpus.chunks.sparkSession
    parameters = _build_unigram_parameters(corpus.vocabulary, shard_tokens, fan_out)
    parameters = replace(
        parameters,
        frequent_pairs=_sum_over_blocks(
            corpus.chunks, _count_frequent_bigrams, FREQUENT_IDS**2
        ),
    )
    counts = sum_into_shards(
        corpus.chunks, _count_trigrams, parameters.trigram_sharding()
    )
    counts = save_blocks(counts, f"{path}/counts")
    parameters = replace(
        parameters, discounts=_estimate_discounts(counts, parameters, max_discounted)
    )
    save_blocks(_compute_backoff_weights(counts, parameters), f"{path}/backoffs")
    save(corpus.vocabulary, f"{path}/vocabulary", options=ZSTD)
    # Write the parameters last, so that their presence marks the model as complete.
    row = {
        name: [np.asarray(value).tolist()] for name, value in asdict(parameters).items()
    }
    save(spark.createDataFrame(pa.table(row)), f"{path}/parameters")
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> KatzModel:
    """Load a model saved by ``fit_model``."""
    (row,) = spark.read.parquet(f"{path}/parameters").toArrow().to_pylist()
    parameters = Parameters(
        **{name: np.array(value)[()] for name, value in row.items()}
    )
    tables = (
        spark.read.parquet(f"{path}/{name}")
        for name in ("vocabulary", "counts", "backoffs")
    )
    return KatzModel(parameters, *tables)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute the discount for each count from 0 to k + 1, given the number of n-grams with each count.

    Following Katz, the Good-Turing estimates are rescaled so that the total mass discounted from counts up to k
    equals the mass of the singletons.
    """
    counts = np.arange(1, len(counts_of_counts) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (len(counts) + 1) * counts_of_counts[-1] / counts_of_counts[1]
        ratios = (
            (counts + 1) * counts_of_counts[2:] / (counts * counts_of_counts[1:-1])
            - correction
        ) / (1 - correction)
    is_valid = (correction < 1) & (ratios > 0) & (ratios < 1)
    return np.array(
        [0, *np.where(is_valid, counts * (1 - ratios), FALLBACK_DISCOUNT), MIN_DISCOUNT]
    )


def _is_frequent(w2: np.ndarray, w1: np.ndarray) -> np.ndarray:
    return np.maximum(w2, w1) < FREQUENT_IDS


def _build_unigram_parameters(
    vocabulary: DataFrame, shard_tokens: int, fan_out: int
) -> Parameters:
    classes = compute_frequency_classes(vocabulary)
    counts = classes["count"].to_numpy()
    class_sizes = classes["words"].to_numpy()
    n_tokens = int(counts @ class_sizes)
    n_documents = (
        vocabulary.filter(F.col("word") == END).agg(F.sum("count")).first()[0] or 0
    )
    # The entries are START, UNKNOWN, each frequency class, and the first id past the vocabulary.
    first_ids = np.cumsum([START, 1, 1, *class_sizes])
    class_counts = np.array([n_documents, 0, *counts, 0])
    n_shards = max(
        math.ceil(n_tokens / shard_tokens),
        vocabulary.sparkSession.sparkContext.defaultParallelism,
    )
    return Parameters(n_shards, fan_out, n_tokens, n_documents, first_ids, class_counts)


def _sum_over_blocks(
    blocks: DataFrame, count_fn: Callable[[Columns], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each block and sum the resulting integer arrays of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(columns) for _, _, columns in read_blocks(batches)),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    sparse_sums = (
        blocks.mapInArrow(sum_partition, "cell long, value long")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(size, np.int64)
    sums[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    return sums


def _extract_training_trigrams(chunk: Columns) -> Columns:
    """Return the trigrams of a chunk's training documents, as chunk-local word indices."""
    tokens, lengths, training, _ = chunk
    return build_trigrams(tokens[training.repeat(lengths) == 1], lengths[training == 1])


def _count_frequent_bigrams(chunk: Columns) -> np.ndarray:
    w2, w1 = map(chunk[-1].take, _extract_training_trigrams(chunk)[:2])
    return np.bincount(
        (w2 * FREQUENT_IDS + w1)[_is_frequent(w2, w1)], minlength=FREQUENT_IDS**2
    )


def _count_trigrams(chunk: Columns) -> Columns:
    *word_indices, counts = count_ngrams(_extract_training_trigrams(chunk))
    return [*map(chunk[-1].take, word_indices), counts]


def _compute_suffix_counts(shard: Columns, parameters: Parameters) -> np.ndarray:
    """Return the count of the suffix bigram (last two words) of each trigram in a shard."""
    w3, w2, _, counts = shard
    bigram_indices = mark_group_starts([w3, w2]).cumsum() - 1
    return parameters.pair_counts(
        w3, w2, np.bincount(bigram_indices, counts).astype(np.int64)[bigram_indices]
    )


def _estimate_discounts(
    counts: DataFrame, parameters: Parameters, max_discounted: int
) -> np.ndarray:
    size = max_discounted + 2

    def histogram(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(np.minimum(values, size), weights, size + 1)[:size].astype(
            np.int64
        )

    def count_occurrences(shard: Columns) -> np.ndarray:
        return np.concatenate(
            [
                histogram(_compute_suffix_counts(shard, parameters), shard[3]),
                histogram(shard[3], shard[3]),
            ]
        )

    # Dividing occurrences by r gives the number of n-grams with count r, even when a bigram spans several shards.
    higher_orders = _sum_over_blocks(counts, count_occurrences, 2 * size).reshape(
        2, size
    ) // np.maximum(np.arange(size), 1)
    unigrams = histogram(
        parameters.class_counts[2:-1], np.diff(parameters.first_ids)[2:]
    )
    return np.array(
        [
            good_turing_discounts(counts_of_counts)
            for counts_of_counts in (unigrams, *higher_orders)
        ]
    )


def _compute_backoff_weights(counts: DataFrame, parameters: Parameters) -> DataFrame:
    """Compute each context's weight: its leftover probability mass over the lower-order mass of its unseen words."""

    def sum_by_context(shard: Columns) -> Columns:
        w3, w2, w1, count = shard
        bigram_count = _compute_suffix_counts(shard, parameters)
        discounted_unigram = parameters.discounted(1, parameters.word_counts(w3))
        discounted_bigram = parameters.discounted(2, bigram_count)
        two_word_sums = sum_by_ngram(
            [w2, w1],
            [count, count - parameters.discounted(3, count), discounted_bigram],
        )
        # Weight each trigram by its share of the suffix bigram's count, so that each bigram is counted once.
        share = count / bigram_count
        word, *sums = sum_by_ngram(
            [w2],
            [
                count,
                (bigram_count - discounted_bigram) * share,
                discounted_unigram * share,
            ],
        )
        return [
            np.concatenate(columns)
            for columns in zip(
                two_word_sums, [word, np.full_like(word, UNKNOWN), *sums]
            )
        ]

    def compute_weights(sums: Columns) -> Columns:
        w2, w1, total, total_discount, lower_order_seen = sums
        lower_order_total = np.where(
            w1 == UNKNOWN, parameters.n_tokens, parameters.word_counts(w2)
        )
        return [
            w2,
            w1,
            total_discount / total / (1 - lower_order_seen / lower_order_total),
        ]

    return sum_into_shards(
        counts, sum_by_context, parameters.context_sharding(), compute_weights
    )
