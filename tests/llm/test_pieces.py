from __future__ import annotations

import random
import struct
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from scorewright.llm.piece_models import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    build_tokenizer,
    parse_piece_model,
    read_piece_model,
)
from scorewright.llm.pieces import decode_ids, encode_documents
from tests.llm.support import documents, random_words, table
from tests.support import sorted_tuples

FRAGMENTS = [
    *"abc  \n\t",
    "ab",
    "the",
    " " * 7,
    "▁",
    "é",
    "😀",
    "漢字",
    "\x00",
    "<s>",
    "<unk>",
    "ａ",
    "1",
    "....",
    "�",
]


def edge_case_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def encode_field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def synthetic_model(
    algorithm, fallback=True, prefix=True, collapse=False, extra=(), rules=None
):
    """Build a SentencePiece model with a synthetic vocabulary and random scores."""
    rng = random.Random(2)
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        *((f"<0x{byte:02X}>", BYTE) for byte in range(256 * fallback)),
    ]
    pieces += [
        (piece, NORMAL) for piece in ["▁", *words, *(f"▁{word}" for word in words[:12])]
    ] + list(extra)
    entries = (
        encode_field(1, piece.encode())
        + encode_field(2, -rng.uniform(2, 9))
        + encode_field(3, piece_type)
        for piece, piece_type in pieces
    )
    rules_spec = (
        SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        if rules
        else b""
    )
    trainer = encode_field(3, algorithm) + encode_field(35, fallback)
    normaliser = rules_spec + encode_field(3, prefix) + encode_field(4, collapse)
    specs = encode_field(2, trainer) + encode_field(
        3, normaliser + encode_field(5, True)
    )
    return parse_piece_model(
        b"".join(encode_field(1, entry) for entry in entries) + specs
    )


MODELS = {
    "supplied": read_piece_model,
    "unigram": lambda: synthetic_model(UNIGRAM),
    "unigram that collapses spaces": lambda: synthetic_model(
        UNIGRAM, fallback=False, collapse=True
    ),
    "unigram that folds characters": lambda: synthetic_model(
        UNIGRAM, collapse=True, rules="nmt_nfkc"
    ),
    "pieces across words": lambda: synthetic_model(
        BPE, extra=[("a▁", NORMAL), ("a▁b", NORMAL)]
    ),
    "no prefix": lambda: synthetic_model(BPE, fallback=False, prefix=False),
}


@pytest.fixture(scope="module", params=MODELS)
def model(request):
    return MODELS[request.param]()


def test_encoding_matches_sentencepiece(spark, model):
    texts = [
        *edge_case_texts(1500),
        *(f"a{' ' * size}b" for size in range(70)),
        " ".join(random_words(random.Random(1), 20_000)),
    ]
    reference = SentencePieceProcessor(model_proto=model.serialised)
    expected = [
        (doc_id, ids, len(ids), True, reference.decode(ids) == texts[doc_id])
        for doc_id, ids in enumerate(reference.encode(texts))
    ]
    assert (
        sorted_tuples(encode_documents(documents(spark, enumerate(texts)), model))
        == expected
    )


def test_decoding_random_ids_matches_sentencepiece(spark, model):
    rng = random.Random(3)
    vocab_size = len(model.pieces)
    id_pool = [0, 1, model.pieces.index("▁")] * 40 + [
        *range(min(vocab_size, 300)),
        *rng.choices(range(vocab_size), k=200),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(1500)]
    decoded_df = table(spark, "n int, ids array<int>", enumerate(id_lists)).select(
        "n", decode_ids(F.col("ids"), model)
    )
    reference = SentencePieceProcessor(model_proto=model.serialised)
    assert sorted_tuples(decoded_df) == list(enumerate(map(reference.decode, id_lists)))


def test_standalone_tokenizer_matches_sentencepiece():
    model = read_piece_model()
    tokenizer = build_tokenizer(model)
    reference = SentencePieceProcessor(model_proto=model.serialised)
    for text in [*edge_case_texts(500), "<0x41>"]:
        ids = tokenizer.encode(text).ids
        assert ids == reference.encode(text) and tokenizer.decode(
            ids
        ) == reference.decode(ids)


def test_misconfigured_model_fails_parity_check(spark):
    model = synthetic_model(BPE)
    encoded_df = encode_documents(
        documents(spark, [(1, "a b"), (2, "a é b")]),
        replace(model, byte_fallback=False),
    )
    assert sorted_tuples(encoded_df, "doc_id", "parity", "round_trip") == [
        (1, True, True),
        (2, False, False),
    ]


def test_handles_edge_case_rows(spark):
    model = synthetic_model(UNIGRAM)
    encoded_df = encode_documents(
        documents(spark, [(None, None), (1, ""), (1, "")], "ids parity"), model
    )
    assert sorted_tuples(encoded_df) == [
        (doc_id, [], 0, True, True) for doc_id in (None, 1, 1)
    ]
    assert encode_documents(documents(spark, []), model).count() == 0
    invalid_df = table(spark, "ids array<int>", zip([None, [3, None], [-1], [10**6]]))
    assert (
        sorted_tuples(invalid_df.select(decode_ids(F.col("ids"), model)))
        == [(None,)] * 4
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        synthetic_model(BPE, extra=[("<mask>", USER_DEFINED)])
