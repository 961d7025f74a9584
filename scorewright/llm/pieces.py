"""SentencePiece encoding and decoding. Encoding uses ``tokenizers``, validated against ``sentencepiece`` at runtime."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scorewright.llm.arrays import offsets, split_by_size
from scorewright.llm.piece_models import (
    MARKER,
    PieceModel,
    build_tokenizer,
    get_piece_bytes,
)
from scorewright.llm.tables import limit_arrow_batches

_BYTES_PER_BATCH = 2 << 20
_MAX_CACHE_BYTES = 12 << 20
_IDS_PER_BATCH = 1 << 18
_WORD_BYTES_PER_BATCH = 32 << 10
_SENTINEL_BYTE = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_documents(
    documents: DataFrame, model: PieceModel, threads: int = 2
) -> DataFrame:
    """Encode each document, returning its ``doc_id``, piece ``ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if ``sentencepiece`` produces the same ids for every word. ``round_trip`` is true if the ids
    decode back to the text, which can fail with a normalising model or a literal space marker in the text. When the
    model allows it, each task encodes batches of distinct words instead of whole texts, using ``threads`` threads.

    A null or empty text has no ids and passes both checks. Nothing is truncated, no control ids are added, and
    control piece strings in the input are treated as ordinary text. Rows are encoded independently, so null ids and
    duplicates are preserved. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batches(documents.sparkSession)
    # Broadcast the tokenizers so that each worker unpickles them once. Every rebuilt tokenizer would leak its caches.
    backends = build_tokenizer(model), SentencePieceProcessor(
        model_proto=model.serialised
    )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (backends, _build_decoding_table(model))
    )
    split_fn = _split_words if model.words_are_independent else _wrap_as_singleton_lists

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
            RAYON_NUM_THREADS=str(threads),
        )
        encoder = _WordEncoder(*broadcast.value[0])
        decoding_table = broadcast.value[1]
        for batch in batches:
            for batch_slice in split_by_size(
                pc.binary_length(batch["text"]), _BYTES_PER_BATCH
            ):
                texts = batch["text"][batch_slice]
                ids, parity = encoder.encode(split_fn(texts))
                round_trip = pc.equal(_decode(ids, *decoding_table), texts)
                yield pa.record_batch(
                    [batch["doc_id"][batch_slice], ids, parity, round_trip],
                    names=list(schema),
                )
                pa.default_memory_pool().release_unused()

    cleaned = documents.select(
        "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    )
    schema = {
        "doc_id": cleaned.dtypes[0][1],
        "ids": "array<int>",
        "parity": "boolean",
        "round_trip": "boolean",
    }
    encoded = cleaned.mapInArrow(
        encode_partition, ", ".join(map(" ".join, schema.items()))
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        "parity",
        "round_trip",
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids to text, matching the output of ``sentencepiece``.

    Control ids decode to an empty string, and each invalid UTF-8 byte to U+FFFD. Returns null if the array is null
    or contains a null or an out-of-range id.
    """
    decoding_table = _build_decoding_table(model)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, *decoding_table)

    is_valid = F.forall(
        ids, lambda piece_id: piece_id.between(0, len(model.pieces) - 1)
    )
    return F.when(is_valid, decode(F.when(is_valid, ids).otherwise(F.array())))


class _WordEncoder:
    """Encodes words with both libraries, keeping a size-bounded cache of results across batches."""

    def __init__(self, tokenizer: Tokenizer, reference: SentencePieceProcessor) -> None:
        self._tokenizer = tokenizer
        self._original = reference
        self._known = self._encode_new(pa.array([], pa.string()))

    def encode(self, words: pa.ListArray) -> tuple[pa.ListArray, np.ndarray]:
        """Return the ids for each list of words, and whether both libraries agree on them."""
        # Evict the newest cache entries, since the words seen first tend to be the most frequent.
        cached = self._known[
            : len(self._known) * _MAX_CACHE_BYTES // max(self._known.nbytes, 1)
        ]
        dict_encoded = pa.concat_arrays(
            [cached["word"], words.flatten()]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[len(cached) :]
        cache_indices = dict_encoded.indices[len(cached) :]
        slices = split_by_size(pc.binary_length(new_words), _WORD_BYTES_PER_BATCH)
        self._known = pa.concat_batches(
            [
                cached,
                *(self._encode_new(new_words[batch_slice]) for batch_slice in slices),
            ]
        )

        ids = self._known["ids"].take(cache_indices)
        word_parity = (
            self._known["agrees"].take(cache_indices).to_numpy(zero_copy_only=False)
        )
        parity = np.logical_and.reduceat(word_parity, words.offsets.to_numpy()[:-1])
        return (
            pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values),
            parity,
        )

    def _encode_new(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                word_list, add_special_tokens=False
            )
        ]
        word_parity = pa.array(
            map(list.__eq__, ids, self._original.encode(word_list, num_threads=1)),
            pa.bool_(),
        )
        return pa.record_batch(
            {
                "word": words,
                "ids": pa.array(ids, pa.list_(pa.int32())),
                "agrees": word_parity,
            }
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts on the first space after each word. The model's prefix on the next word replaces that space."""
    text_offsets = offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(
        pa.concat_arrays([texts]).buffers()[2], np.uint8, text_offsets[-1]
    ).copy()
    is_delimiter = np.zeros(len(data) + 1, bool)
    # A literal marker counts as a space. Checking only its last byte may skip other splits too, which is harmless.
    is_delimiter[1:-1] = (
        (data[1:] == ord(" "))
        & (data[:-1] != ord(" "))
        & (data[:-1] != MARKER.encode()[-1])
    )
    is_delimiter[text_offsets] = is_delimiter[text_offsets - 1] = False
    data[is_delimiter[:-1]] = _SENTINEL_BYTE[0]
    buffers = [None, pa.py_buffer(text_offsets.astype(np.int32)), pa.py_buffer(data)]
    delimited = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
    return pc.split_pattern(delimited, _SENTINEL_BYTE).view(pa.list_(pa.string()))


def _wrap_as_singleton_lists(texts: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)


def _build_decoding_table(model: PieceModel) -> tuple[pa.Array, list[bytes | None]]:
    """Return each id's bytes within a text and at the start of one. None marks ids that are skipped at the start."""
    piece_bytes = get_piece_bytes(model)
    drops_marker = model.add_prefix or model.collapse_spaces
    leading_bytes = [
        data[drops_marker and piece.startswith(MARKER) :]
        for piece, data in zip(model.pieces, piece_bytes)
    ]
    start_indicators = leading_bytes if model.collapse_spaces else piece_bytes
    return pa.array(piece_bytes, pa.binary()), [
        data if starts_text else None
        for data, starts_text in zip(leading_bytes, start_indicators)
    ]


def _decode(
    ids: pa.ListArray, piece_bytes: pa.Array, leading_bytes: list[bytes | None]
) -> pa.Array:
    slices = split_by_size(pc.list_value_length(ids), _IDS_PER_BATCH)
    return pa.concat_arrays(
        [
            _decode_batch(ids[batch_slice], piece_bytes, leading_bytes)
            for batch_slice in slices
        ]
    )


def _decode_batch(
    ids: pa.ListArray, piece_bytes: pa.Array, leading_bytes: list[bytes | None]
) -> pa.Array:
    flat_ids = ids.flatten()
    row_offsets = offsets(pc.list_value_length(ids).to_numpy())
    token_bytes = piece_bytes.take(flat_ids)
    id_values = flat_ids.to_numpy()
    data = token_bytes.buffers()[2]
    byte_offsets = offsets(pc.binary_length(token_bytes).to_numpy())

    def decode_row(start: int, end: int) -> str:
        for index in range(start, end):
            if (head := leading_bytes[id_values[index]]) is not None:
                # Split at ids that decode to nothing, so that the bytes on either side are decoded separately.
                span = byte_offsets[index + 1 : end + 1]
                boundaries = [span[0], *span[1:][span[1:] == span[:-1]], span[-1]]
                first_segment, *rest = (
                    data[left:right].to_pybytes()
                    for left, right in pairwise(boundaries)
                )
                return "".join(map(_decode_utf8, [head + first_segment, *rest]))
        return ""

    return pa.array(map(decode_row, row_offsets[:-1], row_offsets[1:]), pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
