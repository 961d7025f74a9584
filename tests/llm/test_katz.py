from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewright.llm.katz import (
    fit_model,
    index_corpus,
    load_model,
    score_corpus,
    score_documents,
)
from scorewright.llm.katz.blocks import pack, unpack
from scorewright.llm.katz.corpus import START, UNKNOWN
from scorewright.llm.katz.grams import NgramIndex, count_ngrams, distinct
from scorewright.llm.katz.model import FREQUENT_IDS, good_turing_discounts
from tests.llm.support import documents, random_words
from tests.support import assert_rows

BEGIN, END = "\tbegin", "\tend"


def tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


def events(text):
    padded = [BEGIN, BEGIN, *tokens(text)]
    return [(tuple(padded[i - 2 : i]), padded[i]) for i in range(2, len(padded))]


class ReferenceKatz:
    """Dictionary-based reference implementation of the standard Katz backoff model."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for context, word in (event for text in texts for event in events(text)):
            for skip in range(3):
                self.after[context[skip:]][word] += 1
        self.seen = Counter(
            (len(context), count)
            for context, words in self.after.items()
            for count in words.values()
        )
        self.weight, self.total = cache(self.weight), cache(
            lambda context: self.after[context].total()
        )

    def discounted(self, context_length, count):
        if count > 5:
            return count - 0.01
        n = [self.seen[context_length, frequency] for frequency in range(7)]
        if not n[1] or 6 * n[6] >= n[1]:
            return count - 0.5
        ratio = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return count * ratio if 0 < ratio < 1 else count - 0.5

    def probability(self, context, word):
        if count := self.after[context][word]:
            return self.discounted(len(context), count) / self.total(context)
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context):
        leftover = 1 - math.fsum(
            self.probability(context, word) for word in self.after[context]
        )
        return leftover / (
            1
            - math.fsum(
                self.probability(context[1:], word)
                for word in self.after[context]
                if context
            )
        )

    def figures(self, text):
        counts = [self.after[()][word] for word in tokens(text)]
        total = self.total(())
        baseline = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(self.after[()]) + 1)))
            for count in counts
        )
        score = sum(math.log10(self.probability(*event)) for event in events(text))
        return len(counts), sum(map(bool, counts)), total, baseline, score


def is_training(doc_id):
    return doc_id is not None and doc_id % 5 != 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randint(1, 200), 6000)) for _ in range(150)]
    texts += [
        None,
        None,
        "",
        " \n",
        "BA\x0bDo É  ba ",
        "only ever this",
        *["only ever that"] * 9,
    ]
    texts.append(" ".join(random_words(rng, 20_000, 6000)))
    return [*enumerate(texts), (1, texts[1]), (None, "ba unheard do ba")]


@pytest.fixture(scope="module")
def plain(rows):
    return ReferenceKatz(text for doc_id, text in rows if is_training(doc_id))


@pytest.fixture(scope="module")
def fitted(spark, rows, tmp_path_factory):
    docs_df = documents(spark, rows, "training part block score")
    corpus = index_corpus(docs_df, F.col("doc_id") % 5 != 0, chunk_bytes=8000)
    path = str(tmp_path_factory.mktemp("model"))
    return corpus, fit_model(corpus, path, shard_tokens=1500, fan_out=2), path


def test_scores_match_reference_model(rows, plain, fitted):
    corpus, model, _ = fitted
    assert (
        len(plain.after[()]) > 2 * FREQUENT_IDS
        and len(model.parameters.trigram_sharding().spans()) >= 3
    )
    assert_rows(
        score_corpus(corpus, model),
        [(id, is_training(id), *plain.figures(text)) for id, text in rows],
    )


def test_stored_backoff_weights_normalise_distributions(plain, fitted):
    _, model, _ = fitted
    id_to_word = {START: BEGIN} | {
        row.id: row.word or END for row in model.vocabulary.collect()
    }
    weights = {
        tuple(
            id_to_word[word_id]
            for word_id in (first_id, second_id)
            if word_id != UNKNOWN
        ): weight
        for row in model.backoffs.collect()
        for second_id, first_id, weight in zip(*unpack(row.block))
    }
    assert weights.keys() == {
        context for context, counts in plain.after.items() if context and counts
    }
    for context in [
        (BEGIN, BEGIN),
        ("only", "ever"),
        ("only",),
        ("ba",),
        *random.Random(2).sample(sorted(weights), 30),
    ]:
        unseen_words = [
            word
            for word in [*plain.after[()], "\tunknown"]
            if word not in plain.after[context]
        ]
        seen_mass = sum(
            plain.probability(context, word) for word in plain.after[context]
        )
        unseen_mass = weights[context] * sum(
            plain.probability(context[1:], word) for word in unseen_words
        )
        assert unseen_mass > 0 and seen_mass + unseen_mass == pytest.approx(
            1, abs=1e-10
        )


def test_loaded_model_scores_new_documents(spark, plain, fitted):
    new_docs = [(1, "do ba ki never-seen ba"), (2, None)]
    scores_df = score_documents(
        documents(spark, new_docs), load_model(spark, fitted[2])
    )
    assert_rows(
        scores_df, [(doc_id, *plain.figures(text)) for doc_id, text in new_docs]
    )


def test_trigrams_of_hot_bigram_are_balanced_across_shards(fitted):
    params = fitted[1].parameters
    word_ids = np.arange(50_000)
    shard_sizes = np.bincount(
        params.trigram_shards(
            [np.full_like(word_ids, 2), np.full_like(word_ids, 3), word_ids]
        )
    )
    assert shard_sizes.max() < 1.2 * len(word_ids) / params.shards


@pytest.mark.parametrize(
    "texts",
    [[], ["a b"], ["a b", ""]],
    ids=["no rows", "no training", "one empty text"],
)
def test_handles_empty_and_minimal_corpora(spark, tmp_path, texts):
    corpus = index_corpus(documents(spark, enumerate(texts)), F.col("doc_id") > 0)
    expected = [
        (doc_id, doc_id > 0, *ReferenceKatz(texts[1:]).figures(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(score_corpus(corpus, fit_model(corpus, str(tmp_path))), expected)


def test_total_discount_equals_singleton_count():
    frequencies = np.array([0, 2018, 449, 188, 105, 68, 48])
    assert good_turing_discounts(frequencies)[:-1] @ frequencies[:-1] == pytest.approx(
        2018
    )


@given(st.lists(st.lists(st.integers(0, 2**62))), st.lists(st.floats(allow_nan=False)))
def test_pack_unpack_round_trip(integers, doubles):
    columns = [
        np.array(doubles, float),
        *(np.array(col, np.int64) for col in [*integers, *map(sorted, integers)]),
    ]
    assert [col.tolist() for col in unpack(pack(columns))] == [
        col.tolist() for col in columns
    ]


@given(st.lists(st.tuples(*[st.integers(0, 3) | st.just(2**62)] * 3)))
def test_distinct_ngrams_are_sorted_counted_and_indexed(ngrams):
    columns = list(np.array(ngrams, np.int64).reshape(-1, 3).T)
    keys, inverse = distinct(columns)
    assert list(zip(*count_ngrams(columns))) == [
        (*ngram, count) for ngram, count in sorted(Counter(ngrams).items())
    ]
    unique_ngrams = list(zip(*keys))
    assert (
        unique_ngrams == sorted(set(ngrams))
        and [unique_ngrams[i] for i in inverse] == ngrams
    )


def test_ngram_index_finds_only_indexed_ngrams():
    ngrams, _ = distinct(
        list(np.random.default_rng(1).integers(500, size=(2, 200_000)))
    )
    positions = np.arange(len(ngrams[0]))
    actual = NgramIndex([word_ids[::2] for word_ids in ngrams]).find(ngrams)
    assert np.array_equal(actual, np.where(positions % 2, -1, positions // 2))
