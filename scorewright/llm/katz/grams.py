"""In-memory n-gram counting, hashing and lookup within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from scorewright.llm.katz.blocks import Block, Columns, bit_width, stable_argsort

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def distinct(grams: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct n-grams, and the index of each input n-gram among them."""
    low_digit, *high_digits = digits = list(
        _iter_radix_digits(grams, 63 - len(grams[0]).bit_length())
    )
    order = stable_argsort(low_digit)
    for digit in high_digits:
        order = order[stable_argsort(digit[order])]
    is_group_start = mark_group_starts([digit[order] for digit in digits])
    inverse = np.empty_like(order)
    first_indices = order[is_group_start]
    inverse[order] = is_group_start.cumsum() - 1
    return [words[first_indices] for words in grams], inverse


def count_ngrams(grams: Columns) -> Columns:
    """Return the sorted distinct n-grams, followed by their counts. Small ids need only a single sort."""
    keys, *high_digits = _iter_radix_digits(grams, 63)
    if high_digits:
        return sum_by_ngram(grams, [np.ones_like(keys)])
    keys, *columns = np.unique(keys, return_counts=True)
    for width in map(bit_width, reversed(grams)):
        keys, columns = keys >> width, [keys & (1 << width) - 1, *columns]
    return columns


def _iter_radix_digits(grams: Columns, digit_bits: int) -> Iterator[np.ndarray]:
    """Bit-pack each n-gram's ids and yield radix digits of ``digit_bits`` bits, least significant first."""
    digit, used_bits = 0, 0
    for words in reversed(grams):
        width = bit_width(words)
        while width > (free_bits := digit_bits - used_bits):
            yield digit | (words & (1 << free_bits) - 1) << used_bits
            words = words >> free_bits
            width = width - free_bits
            digit = 0
            used_bits = 0
        digit = digit | words << used_bits
        used_bits = used_bits + width
    yield digit


def mark_group_starts(grams: Columns) -> np.ndarray:
    """Return a mask of the sorted n-grams that differ from their predecessor."""
    return np.logical_or.reduce([np.diff(words, prepend=-1) != 0 for words in grams])


def sum_by_ngram(grams: Columns, values: Columns) -> Columns:
    """Return the distinct n-grams, followed by each value column summed per n-gram."""
    keys, inverse = distinct(grams)
    return [
        *keys,
        *(np.bincount(inverse, column).astype(column.dtype) for column in values),
    ]


def merge_blocks(blocks: Iterable[Block], order: int) -> Columns:
    """Sum values by n-gram across blocks, each holding ``order`` key columns followed by value columns."""
    columns = [
        np.concatenate(arrays) for arrays in zip(*(columns for _, _, columns in blocks))
    ]
    return sum_by_ngram(columns[:order], columns[order:])


def hash_shards(grams: Columns, shards: int, seed: int = 0) -> np.ndarray:
    """Hash-partition n-grams evenly across the shards, returning the shard index of each."""
    hashes = np.uint64(seed << 48)
    for words in grams:
        hashes = (hashes ^ hashes >> 29 ^ words.view(np.uint64)) * _HASH_MULTIPLIER
    return ((hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)


class NgramIndex:
    """Multi-level hash index over distinct n-grams. Collisions in one hash table overflow into a smaller one."""

    def __init__(self, grams: Columns) -> None:
        self._grams, self._tables = grams, []
        pending = np.arange(len(grams[0]), dtype=np.int32)
        while len(pending):
            self._tables.append(table := np.full(3 * len(pending) + 4096, -1, np.int32))
            slots = hash_shards(grams, len(table), len(self._tables))
            table[slots] = pending
            collisions = np.flatnonzero(table[slots] != pending)
            pending, grams = pending[collisions], [words[collisions] for words in grams]

    def find(self, grams: Columns) -> np.ndarray:
        """Return the index of each n-gram, or -1 if it is not found."""
        indices = np.full(len(grams[0]), -1)
        pending = np.arange(len(grams[0]))
        for seed, table in enumerate(self._tables, start=1):
            candidates = table[hash_shards(grams, len(table), seed)].astype(np.intp)
            is_match = np.logical_and.reduce(
                [
                    stored[candidates] == words
                    for stored, words in zip(self._grams, grams)
                ]
            )
            indices[pending] = np.where(is_match, candidates, -1)
            collisions = np.flatnonzero(~is_match & (candidates >= 0))
            pending, grams = pending[collisions], [words[collisions] for words in grams]
        return indices
