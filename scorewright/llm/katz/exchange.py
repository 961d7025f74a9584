"""Distributed n-gram operations: aggregation into shards, and lookups against those shards.

If every chunk wrote to every shard, blocks would shrink to single n-grams as the corpus grows. Each task therefore
writes to at most ``fan_out`` parts. With more shards than that, n-grams are routed through relays, each of which
collects about one chunk of data for a range of shards. This costs one extra shuffle per factor of ``fan_out``, and
merges frequent n-grams at each hop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.llm.arrays import iter_run_slices
from scorewright.llm.katz.blocks import (
    LOCAL_ORIGIN,
    BLOCK_SCHEMA,
    Block,
    Columns,
    block_rows,
    map_blocks,
    map_block_partitions,
    save_blocks,
    split_by_shard,
    stable_argsort,
)
from scorewright.llm.katz.grams import count_ngrams, distinct, hash_shards, merge_blocks
from scorewright.llm.tables import scratch_path
from scorewright.storage import scratch_scope

FAN_OUT = 256


@dataclass(frozen=True)
class Sharding:
    """Partitioning and routing scheme for the n-grams of one order."""

    order: int
    shards: int
    shard_of: Callable[[Columns], np.ndarray]
    fan_out: int = FAN_OUT
    # Relays per shard. Greater than one when the corpus is larger than the table.
    relays: int = 1

    def spans(self) -> list[int]:
        """Return the number of shards covered by one destination at each shuffle hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def destinations(self, origin: int, grams: Columns, span: int) -> np.ndarray:
        """Return each n-gram's shard or, if ``span`` > 1, the relay that serves this origin for its shard range."""
        n_relays = 1 if span == 1 else span * self.relays
        return self.shard_of(grams) // span * n_relays + hash_shards(
            [np.array([origin])], n_relays
        )


def sum_into_shards(
    blocks: DataFrame,
    get_entries: Callable[[Columns], Columns],
    sharding: Sharding,
    finalise: Callable[[Columns], Columns] = list,
) -> DataFrame:
    """Sum values by n-gram across all blocks, and return a table with one block per shard.

    ``get_entries`` extracts a block's n-grams and values, and ``finalise`` is applied to each shard's totals.
    """

    def route(part: int, columns: Columns, span: int) -> Iterator[Block]:
        return split_by_shard(
            part, sharding.destinations(part, columns[: sharding.order], span), columns
        )

    def merge_and_forward(
        span: int, part: int, received: Iterator[Block]
    ) -> Iterator[pa.RecordBatch]:
        yield block_rows(route(part, merge_blocks(received, sharding.order), span))

    def build_shard(shard: int, received: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        yield block_rows(
            [(shard, LOCAL_ORIGIN, finalise(merge_blocks(received, sharding.order)))]
        )

    first_span, *remaining_spans = sharding.spans()
    routed = map_blocks(
        blocks, lambda part, columns: route(part, get_entries(columns), first_span)
    )
    for span in remaining_spans:
        routed = map_block_partitions(routed, partial(merge_and_forward, span))
    return map_block_partitions(routed, build_shard)


@dataclass(frozen=True)
class ShardedTable:
    """A sharded n-gram table built by ``sum_into_shards``."""

    blocks: DataFrame
    sharding: Sharding
    # Builds a shard's lookup function, which maps n-grams to value columns.
    finder: Callable[[Columns], Callable[[Columns], Columns]]
    # Values returned for lookups against an empty shard.
    defaults: list[float]

    def look_up(
        self,
        chunks: DataFrame,
        get_ngrams: Callable[[Columns], Columns],
        build_batch: Callable[[int, Columns, Columns], pa.RecordBatch],
        schema: str = BLOCK_SCHEMA,
        hop: int = 0,
    ) -> DataFrame:
        """Call ``build_batch`` with each chunk's id, columns and looked-up n-gram values, and save the resulting rows.

        ``get_ngrams`` returns a chunk's n-grams as indices into the ids in its last column.
        """
        sharding = replace(
            self.sharding, relays=max(1, round(chunks.count() / self.sharding.shards))
        )
        span = sharding.spans()[hop]
        defaults = self.defaults

        def build_requests(part: int, chunk: Columns) -> Iterator[Block]:
            keys = [*map(chunk[-1].take, count_ngrams(get_ngrams(chunk))[:-1])]
            return split_by_shard(part, sharding.destinations(part, keys, span), keys)

        def join_responses(
            part: int, received: Iterator[Block]
        ) -> Iterator[pa.RecordBatch]:
            chunk, *responses = (columns for _, _, columns in received)
            # Responses carry no keys, so they are matched to the chunk's requests by position.
            keys, inverse = distinct(get_ngrams(chunk))
            request_order = stable_argsort(
                sharding.destinations(part, [*map(chunk[-1].take, keys)], span)
            )
            positions = np.empty_like(request_order)
            positions[request_order] = np.arange(len(request_order))
            columns = zip(*responses, [np.array([value])[:0] for value in defaults])
            response_index = positions[inverse]
            yield build_batch(
                part,
                chunk,
                [np.concatenate(arrays)[response_index] for arrays in columns],
            )

        output_path = scratch_path(chunks.sparkSession)
        with scratch_scope():
            requests = map_blocks(chunks, build_requests)
            if span == 1:
                responses = save_blocks(
                    map_block_partitions(
                        self.blocks.union(requests),
                        partial(_serve_lookups, self.finder, defaults),
                    )
                )
            else:
                relays = save_blocks(
                    map_block_partitions(requests, _merge_relay_requests)
                )
                responses = self.look_up(
                    relays, lambda relay: relay[:-2], _route_responses, hop=hop + 1
                )
            return save_blocks(
                map_block_partitions(chunks.union(responses), join_responses, schema),
                output_path,
            )


def _serve_lookups(
    finder: Callable, defaults: list[float], shard: int, received: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    def iter_responses() -> Iterator[Block]:
        find = None
        for _, origin, columns in received:
            if origin == LOCAL_ORIGIN:
                find = finder(columns)
            else:
                yield origin, shard, (
                    find(columns)
                    if find
                    else [np.full(len(columns[0]), value) for value in defaults]
                )

    yield block_rows(iter_responses())


def _merge_relay_requests(
    part: int, received: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    """Merge a relay's requests into one chunk holding the n-grams, the origin of each, and the word ids."""
    requests = [[*keys, np.full_like(keys[0], origin)] for _, origin, keys in received]
    *grams, origins = map(np.concatenate, zip(*requests))
    (ids,), inverse = distinct([np.concatenate(grams)])
    yield block_rows(
        [(part, LOCAL_ORIGIN, [*np.split(inverse, len(grams)), origins, ids])]
    )


def _route_responses(part: int, relay: Columns, found: Columns) -> pa.RecordBatch:
    origins = relay[-2]
    return block_rows(
        (int(origins[run.start]), part, [column[run] for column in found])
        for run in iter_run_slices(origins)
    )
