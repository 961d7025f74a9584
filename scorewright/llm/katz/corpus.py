"""Encode texts as word ids, in chunks of a few megabytes.

Tokenisation lower-cases A to Z, splits on ASCII whitespace and appends an end token to every text. Ids are assigned in
descending frequency order, which keeps them small and lets a small lookup table map any id to its word's count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import offsets, split_by_size
from scorewright.llm.katz.blocks import (
    LOCAL_ORIGIN,
    BLOCK_SCHEMA,
    Columns,
    block_rows,
    pack,
    save_blocks,
    unpack,
)
from scorewright.llm.tables import ZSTD, save, scratch_path
from scorewright.storage import scratch_scope

# Ids of the start-of-text padding, out-of-vocabulary words and the most frequent word.
START, UNKNOWN, FIRST_WORD = range(3)
# The end token's representation in the vocabulary.
END = ""

CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Corpus:
    """Documents encoded with a shared vocabulary."""

    # ``word``, ``id`` and ``count`` of each training token.
    vocabulary: DataFrame
    # ``doc_id``, ``training``, and the document's ``position`` within chunk ``part``.
    documents: DataFrame
    # One block per chunk: its tokens, each document's length and training flag, and the sorted global ids of the
    # chunk's words. Tokens are indices into those ids.
    chunks: DataFrame


def index_corpus(
    documents: DataFrame,
    training: Column | bool = True,
    vocabulary: DataFrame | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Corpus:
    """Encode every ``text`` with the given vocabulary, or with one built from the rows where ``training`` is true.

    A null text is treated as empty and yields only the end token. A text longer than a chunk gets its own chunk. Each
    row is a document, even if its id is null or duplicated. Other columns are ignored, and the input may be empty.
    """
    spark = documents.sparkSession
    paths = [scratch_path(spark) for _ in range(3)]
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = documents.select(
        "doc_id", F.lit(training).eqNullSafe(True).alias("training"), text
    )
    with scratch_scope():
        local_chunks = save_blocks(
            _tokenise(texts, chunk_bytes).withColumn(
                "part", F.monotonically_increasing_id()
            )
        )
        if vocabulary is None:
            vocabulary = _assign_word_ids(local_chunks, paths[0])
        chunk_documents = local_chunks.select(
            "part", F.posexplode("documents").alias("position", "document")
        )
        document_index = save(
            chunk_documents.select("document.*", "part", "position"), paths[1]
        )
        return Corpus(
            vocabulary,
            document_index,
            save_blocks(_map_to_global_ids(local_chunks, vocabulary), paths[2]),
        )


def build_trigrams(tokens: np.ndarray, lengths: np.ndarray) -> Columns:
    """Return each token with its two preceding tokens, padded with ``START``."""
    previous = lag_within_documents(tokens, lengths, START)
    return [tokens, previous, lag_within_documents(previous, lengths, START)]


def lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag the values of concatenated documents by one token, using ``fill_value`` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[offsets(lengths)[:-1]] = fill_value
    return shifted


def compute_frequency_classes(vocabulary: DataFrame) -> pa.Table:
    """Return each distinct ``count`` in descending order, with the number of ``words`` that have it.

    The distinct counts sum to at most the token count N, so the result has fewer than sqrt(2N) rows.
    """
    return (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )


def _tokenise(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tokenise texts into one row per chunk, dictionary-encoded against the chunk's own ``words`` list."""

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(chunk["text"]))
        # A trailing space makes the split emit an empty string, the end token. An empty text already yields one.
        terminated = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, END, " ")
        )
        word_lists = pc.ascii_split_whitespace(terminated)
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).to_numpy()
        tokens = encoded.indices.to_numpy()
        training = chunk["training"].cast(pa.int64()).to_numpy()
        list_columns = {
            "documents": chunk.select(["doc_id", "training"]).to_struct_array(),
            "words": encoded.dictionary,
            "counts": pa.array(
                np.bincount(tokens, training.repeat(lengths)).astype(np.int64)
            ),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        return pa.record_batch({**row, "block": [pack([tokens, lengths, training])]})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                encode_chunk(batch[rows])
                for rows in split_by_size(pc.binary_length(batch["text"]), chunk_bytes)
            )

    doc_schema = df.drop("text").schema.simpleString()
    return df.mapInArrow(
        encode_batches,
        f"documents array<{doc_schema}>, words array<string>, counts array<long>, block binary",
    )


def _assign_word_ids(local_chunks: DataFrame, path: str) -> DataFrame:
    """Assign consecutive ids to the training words by descending count, using per-partition offsets."""
    counts = (
        local_chunks.select(F.inline(F.arrays_zip("words", "counts")))
        .toDF("word", "count")
        .filter("count > 0")
    )
    ordered = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), F.xxhash64("word"))
    )
    # The lower 33 bits of monotonically_increasing_id hold the row's index within its partition.
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    words = save(
        ordered.withColumns({"range": F.spark_partition_id(), "place": row_index}),
        path,
        options=ZSTD,
    )
    ranges = words.groupBy("range").count().toArrow().sort_by("range")
    first_ids = pa.table(
        {
            "range": ranges["range"],
            "first_id": FIRST_WORD + offsets(ranges["count"].to_numpy())[:-1],
        }
    )
    # The broadcast table has only one row per shuffle partition.
    with_offsets = words.join(
        F.broadcast(local_chunks.sparkSession.createDataFrame(first_ids)), "range"
    )
    return with_offsets.selectExpr("word", "first_id + place AS id", "count")


def _map_to_global_ids(local_chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each chunk's words with their vocabulary ids. A word is joined once per chunk, regardless of frequency.

    Every chunk's id list includes ``START`` and ``UNKNOWN``, so their local indices equal their global ids.
    """

    def remap_chunk(chunk: pa.Table, word_ids: pa.Table) -> pa.Table:
        tokens, *doc_columns = unpack(chunk["block"][0].as_py())
        ids = np.full(tokens.max() + 1, UNKNOWN)
        ids[word_ids["index"].to_numpy()] = word_ids["id"].to_numpy()
        sorted_ids, inverse = np.unique(
            np.append(ids, [START, UNKNOWN]), return_inverse=True
        )
        return pa.table(
            block_rows(
                [
                    (
                        chunk["part"][0].as_py(),
                        LOCAL_ORIGIN,
                        [inverse[tokens], *doc_columns, sorted_ids],
                    )
                ]
            )
        )

    words = local_chunks.select(
        F.col("part").alias("chunk"), F.posexplode("words").alias("index", "word")
    )
    word_ids = words.join(vocabulary.hint("shuffle_hash"), "word").select(
        "chunk", "index", "id"
    )
    return (
        local_chunks.select("part", "block")
        .groupBy("part")
        .cogroup(word_ids.groupBy("chunk"))
        .applyInArrow(remap_chunk, BLOCK_SCHEMA)
    )
