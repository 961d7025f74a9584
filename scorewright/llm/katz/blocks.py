"""Compressed block format for shuffling n-grams between tasks.

Storing each n-gram as its own Spark row would take about ten times the space of the source text. Instead, a task
packs all its data for one destination into one compressed ``BLOCK_SCHEMA`` row: the destination ``part`` (a table
shard or a corpus chunk), its ``origin``, and a ``block`` of columns.

A set of n-grams is an integer array with one column per n-gram and one row per word, the most recent word first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from scorewright.llm.arrays import offsets, iter_run_slices
from scorewright.llm.tables import save

BLOCK_SCHEMA = "part long, origin long, block binary"
# Sentinel origin for a part's own block, which sorts before the blocks it receives.
LOCAL_ORIGIN = -1

Columns = Sequence[np.ndarray]
Block = tuple[int, int, Columns]

# By default, Parquet would buffer 100 of these multi-megabyte rows before its first size check.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "2",
    "parquet.enable.dictionary": "false",
}
_DOUBLES, _INTEGERS, _STEPS = range(3)


def pack(columns: Columns) -> bytes:
    """Compress columns of doubles or non-negative integers. Integers use byte planes, delta-encoded if sorted."""
    header, planes = [len(columns)], []
    for column in columns:
        if column.dtype == np.float64:
            header += [_DOUBLES, len(column), 8]
            planes.append(column)
            continue
        is_sorted = (column[1:] >= column[:-1]).all()
        encoding, values = (
            (_STEPS, np.diff(column, prepend=0)) if is_sorted else (_INTEGERS, column)
        )
        width = -(-bit_width(values) // 8)
        header += [encoding, len(values), width]
        planes.extend(
            np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        )
    # Id bytes have a skewed distribution but few repeated sequences, so keep match finding cheap.
    params = zstandard.ZstdCompressionParameters.from_level(
        1, window_log=17, hash_log=10, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    compressed = []
    for plane in (np.array(header), *planes):
        compressed += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join(compressed) + compressor.flush()


def unpack(block: bytes) -> Columns:
    """Decompress a block written by ``pack`` into its columns."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(block)
    header = np.frombuffer(
        data, np.int64, 3 * np.frombuffer(data, np.int64, 1)[0], offset=8
    ).reshape(-1, 3)
    columns = []
    for (encoding, length, width), start in zip(
        header, 8 + header.nbytes + offsets(header[:, 1] * header[:, 2])
    ):
        if encoding == _DOUBLES:
            columns.append(np.frombuffer(data, np.float64, length, start).copy())
            continue
        values = np.zeros(length, "<i8")
        for byte in range(width):
            values.view(np.uint8)[byte::8] = np.frombuffer(
                data, np.uint8, length, start + byte * length
            )
        columns.append(values.cumsum() if encoding == _STEPS else values)
    return columns


def save_blocks(df: DataFrame, path: str | None = None) -> DataFrame:
    """Call ``save`` with Parquet options tuned for a small number of large rows."""
    return save(df, path, options=_LARGE_ROW_WRITE_OPTIONS)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Unpack ``BLOCK_SCHEMA`` rows one at a time."""
    for batch in batches:
        for part, origin, block in zip(
            batch["part"].to_pylist(), batch["origin"].to_pylist(), batch["block"]
        ):
            yield part, origin, unpack(block.as_py())


def block_rows(blocks: Iterable[Block]) -> pa.RecordBatch:
    """Pack blocks into a record batch of ``BLOCK_SCHEMA`` rows."""
    rows = [
        {"part": part, "origin": origin, "block": pack(columns)}
        for part, origin, columns in blocks
    ]
    return pa.RecordBatch.from_pylist(
        rows,
        pa.schema({"part": pa.int64(), "origin": pa.int64(), "block": pa.binary()}),
    )


def map_blocks(
    df: DataFrame, func: Callable[[int, Columns], Iterable[Block]]
) -> DataFrame:
    """Apply ``func`` to each row's part and columns, and return the resulting blocks."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            block_rows(func(part, columns)) for part, _, columns in read_blocks(batches)
        )

    return df.mapInArrow(map_batches, BLOCK_SCHEMA)


def map_block_partitions(
    df: DataFrame,
    func: Callable[[int, Iterator[Block]], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Repartition blocks by ``part``, and stream each part's blocks through ``func`` in ``origin`` order."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, blocks in groupby(read_blocks(batches), itemgetter(0)):
            yield from func(part, blocks)

    return (
        df.repartition("part")
        .sortWithinPartitions("part", "origin")
        .mapInArrow(map_batches, schema)
    )


def split_by_shard(
    origin: int, shards: np.ndarray, columns: Columns
) -> Iterator[Block]:
    """Split entries into one block per non-empty shard, preserving their order within each shard."""
    order = stable_argsort(shards)
    shards, *columns = (column[order] for column in (shards, *columns))
    return (
        (int(shards[run.start]), origin, [column[run] for column in columns])
        for run in iter_run_slices(shards)
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``values``.

    For values too wide for NumPy's radix sort, sorting with the positions packed into the low bits is much faster.
    """
    value_bits = bit_width(values)
    index_bits = len(values).bit_length()
    if value_bits <= 16 or value_bits + index_bits > 63:
        return np.argsort(
            values.astype(np.uint16) if value_bits <= 16 else values, kind="stable"
        )
    keys = values << index_bits | np.arange(len(values))
    keys.sort()
    return keys & (1 << index_bits) - 1


def bit_width(values: np.ndarray) -> int:
    """Return the bit length of the largest value in an array of non-negative integers."""
    return int(values.max(initial=0)).bit_length()
