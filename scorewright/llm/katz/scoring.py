"""Score documents against the model's partitioned tables.

Each chunk looks up the counts of its distinct trigrams and runs the backoff recursion for every token. It then looks
up weights only for the contexts that it backed off from. Lookup keys are deduplicated within each chunk, so frequent
words and repeated passages do not skew the load on the shards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import offsets
from scorewright.llm.katz.blocks import LOCAL_ORIGIN, Columns, block_rows
from scorewright.llm.katz.corpus import (
    FIRST_WORD,
    UNKNOWN,
    Corpus,
    index_corpus,
    lag_within_documents,
    build_trigrams,
)
from scorewright.llm.katz.exchange import ShardedTable
from scorewright.llm.katz.grams import NgramIndex, mark_group_starts
from scorewright.llm.katz.model import KatzModel, Parameters
from scorewright.llm.tables import save, scratch_path
from scorewright.storage import scratch_scope

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_SCORE_SCHEMA = "part long, position long, n_tokens long, n_known long, base_score double, score double"


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score a DataFrame with ``doc_id`` and ``text`` columns. See ``score_corpus``."""
    return score_corpus(index_corpus(documents, False, model.vocabulary), model).drop(
        "training"
    )


def score_corpus(corpus: Corpus, model: KatzModel) -> DataFrame:
    """Score a corpus encoded with the model's vocabulary, returning one row per document.

    The columns are ``doc_id``, ``training``, ``n_tokens`` (including the end token), ``n_known`` (in-vocabulary
    tokens), the model's ``train_tokens``, and the text's log10 probability under additively smoothed unigrams
    (``base_score``) and under the model (``score``). Both scores are always finite. See ``index_corpus`` for how
    edge-case rows are handled.
    """
    parameters = model.parameters
    count_table = ShardedTable(
        model.counts, parameters.trigram_sharding(), _build_count_lookup, [0, 0]
    )
    weight_table = ShardedTable(
        model.backoffs, parameters.context_sharding(), _build_weight_lookup, [1.0]
    )

    def score_chunk(part: int, chunk: Columns, found: Columns) -> pa.RecordBatch:
        return block_rows(
            [(part, LOCAL_ORIGIN, _compute_unweighted_scores(chunk, found, parameters))]
        )

    output_path = scratch_path(corpus.chunks.sparkSession)
    with scratch_scope():
        unweighted_scores = count_table.look_up(
            corpus.chunks, lambda chunk: build_trigrams(*chunk[:2]), score_chunk
        )
        scores = weight_table.look_up(
            unweighted_scores, lambda chunk: chunk[:2], _apply_weights, _SCORE_SCHEMA
        )
        train_tokens = (
            F.lit(int(parameters.n_tokens)).cast("long").alias("train_tokens")
        )
        columns = (
            "doc_id",
            "training",
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )
        return save(
            scores.join(corpus.documents, ["part", "position"]).select(*columns),
            output_path,
        )


def _build_count_lookup(shard: Columns) -> Callable[[Columns], Columns]:
    """Build a lookup that returns the shard-local suffix bigram count and the trigram count for each trigram."""
    *trigrams, counts = shard
    is_group_start = mark_group_starts(trigrams[:2])
    trigram_index = NgramIndex(trigrams)
    bigram_index = NgramIndex([words[is_group_start] for words in trigrams[:2]])
    # A missing n-gram has index -1, which selects the sentinel appended here.
    trigram_to_bigram = np.append(is_group_start.cumsum() - 1, -1)
    trigram_counts = np.append(counts, 0)
    bigram_counts = np.append(
        np.add.reduceat(counts, np.flatnonzero(is_group_start)), 0
    )

    def look_up_counts(keys: Columns) -> Columns:
        trigram_rows = trigram_index.find(keys)
        bigram_rows = trigram_to_bigram[trigram_rows]
        unseen = np.flatnonzero(trigram_rows < 0)
        bigram_rows[unseen] = bigram_index.find([words[unseen] for words in keys[:2]])
        return [bigram_counts[bigram_rows], trigram_counts[trigram_rows]]

    return look_up_counts


def _build_weight_lookup(shard: Columns) -> Callable[[Columns], Columns]:
    """Build a lookup from context to backoff weight. Only contexts seen in training are queried."""
    *contexts, weights = shard
    index = NgramIndex(contexts)
    return lambda keys: [weights[index.find(keys)]]


def _compute_unweighted_scores(
    chunk: Columns, found: Columns, parameters: Parameters
) -> Columns:
    """Score a chunk without applying backoff weights.

    Returns the contexts that need a weight, their document indices, the per-document metrics and the word ids.
    """
    tokens, lengths, _, ids = chunk
    _, w2, w1 = build_trigrams(tokens, lengths)
    word_counts = parameters.word_counts(ids)
    counts = {
        1: word_counts[tokens],
        2: parameters.pair_counts(ids[tokens], ids[w2], found[0]),
        3: found[1],
    }
    # An n-gram's context is the (n - 1)-gram that ends at the previous token.
    context_counts = {
        order + 1: lag_within_documents(counts[order], lengths, parameters.n_documents)
        for order in (1, 2)
    }
    context_counts[1] = np.broadcast_to(parameters.n_tokens, len(tokens))
    backoff_positions = {}

    def compute_probabilities(order: int, positions: np.ndarray) -> np.ndarray:
        if order == 0:
            return np.full(len(positions), parameters.unknown_probability())
        count = counts[order][positions]
        context_count = context_counts[order][positions]
        probs = parameters.discounted(order, count) / np.maximum(context_count, 1)
        is_unseen = count == 0
        probs[is_unseen] = compute_probabilities(order - 1, positions[is_unseen])
        backoff_positions[order] = positions[is_unseen & (context_count > 0)]
        return probs

    log_probs = np.log10(compute_probabilities(3, np.arange(len(tokens))))
    n_outcomes = parameters.first_ids[-1] - FIRST_WORD + 1
    base_log_probs = np.log10(
        (word_counts + BASE_SMOOTHING)
        / (parameters.n_tokens + BASE_SMOOTHING * n_outcomes)
    )[tokens]
    metrics = (
        np.add.reduceat(values, offsets(lengths)[:-1])
        for values in (np.sign(counts[1]), base_log_probs, log_probs)
    )

    positions = np.concatenate([backoff_positions[3], backoff_positions[2]])
    context_w1 = np.concatenate(
        [w1[backoff_positions[3]], np.full_like(backoff_positions[2], UNKNOWN)]
    )
    return [
        w2[positions],
        context_w1,
        np.arange(len(lengths)).repeat(lengths)[positions],
        lengths,
        *metrics,
        ids,
    ]


def _apply_weights(part: int, chunk: Columns, found: Columns) -> pa.RecordBatch:
    _, _, doc_indices, n_tokens, n_known, base_score, unweighted_score, _ = chunk
    score = unweighted_score + np.bincount(
        doc_indices, np.log10(found[0]), len(n_tokens)
    )
    join_keys = {"part": np.full(len(score), part), "position": np.arange(len(score))}
    metrics = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": base_score,
        "score": score,
    }
    return pa.record_batch(join_keys | metrics)
