"""Parse SentencePiece model files without the protobuf library and convert them for the ``tokenizers`` library."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Piece type and model type enum values from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """The model file fields needed for encoding and decoding. The three lists are indexed by piece id."""

    serialised: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_prefix: bool
    collapse_spaces: bool

    @property
    def words_are_independent(self) -> bool:
        """Whether encoding each word separately produces the same ids as encoding the whole text."""
        keeps_word_starts = self.add_prefix and (
            self.collapse_spaces or not self.character_map
        )
        return (
            keeps_word_starts
            and MARKER in self.pieces
            and not any(MARKER in p.lstrip(MARKER) for p in self.pieces)
        )


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a local model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    return parse_piece_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def parse_piece_model(serialised: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ``ValueError`` for features the converted tokenizer cannot reproduce."""
    fields = list(_iter_protobuf_fields(serialised))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer, normaliser, denormaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3, 5)
    )
    model = PieceModel(
        serialised,
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=[entry.get(3, NORMAL) for entry in entries],
        algorithm=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35, False)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normaliser.get(2, b""),
        add_prefix=bool(normaliser.get(3, True)),
        collapse_spaces=bool(normaliser.get(4, True)),
    )
    unsupported = {
        "word or character segmentation": model.algorithm not in (UNIGRAM, BPE),
        "no unknown piece": UNKNOWN not in model.kinds,
        "user-defined or unused pieces": USER_DEFINED in model.kinds
        or UNUSED in model.kinds,
        "markers that follow words": trainer.get(24, False),
        "unmarked spaces": not normaliser.get(5, True),
        "a denormaliser": denormaliser.get(2, b""),
    }
    if detected := [
        feature for feature, is_present in unsupported.items() if is_present
    ]:
        raise ValueError(
            f"cannot rebuild a SentencePiece model with {' and '.join(detected)}"
        )
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field. Values are integers for varints and bytes otherwise."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's normaliser, space marker, scores and byte fallback."""
    # Prefix control pieces with a space so that input cannot match them: normalised text contains no spaces.
    tokens = [
        piece if kind in (NORMAL, BYTE) else f" {piece}"
        for piece, kind in zip(model.pieces, model.kinds)
    ]
    tokenizer = Tokenizer(
        _build_unigram_model(model, tokens)
        if model.algorithm == UNIGRAM
        else _build_bpe_model(model, tokens)
    )

    normaliser_steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.collapse_spaces:
        normaliser_steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {MARKER}]+\z"), "")
        )
    # Avoid the library's Metaspace step, which omits the prefix when a text starts with a space.
    normaliser_steps.append(normalizers.Replace(" ", MARKER))
    if model.add_prefix:
        normaliser_steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence(normaliser_steps)
    decoder_steps = [
        decoders.Replace(MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    tokenizer.decoder = decoders.Sequence(
        [*decoder_steps, decoders.Strip(" ", left=int(model.add_prefix))]
    )
    return tokenizer


def _build_unigram_model(model: PieceModel, tokens: list[str]) -> models.Model:
    # A byte piece must score below its six characters combined, so that literal text like "<0x41>" never matches it.
    byte_score = 7 * min(model.scores) - 1
    scores = [
        byte_score if kind == BYTE else score
        for score, kind in zip(model.scores, model.kinds)
    ]
    return models.Unigram(
        list(zip(tokens, scores)), model.kinds.index(UNKNOWN), model.byte_fallback
    )


def _build_bpe_model(model: PieceModel, tokens: list[str]) -> models.Model:
    """Build a BPE model with a merge for every pair of pieces that forms a third, ranked by that piece's score.

    Ties are broken by longest left piece, to match SentencePiece's left-to-right merge order.
    """
    scores = {
        piece: score
        for piece, score, kind in zip(model.pieces, model.scores, model.kinds)
        if kind == NORMAL
    }
    splits = (
        (piece[:index], piece[index:])
        for piece in scores
        for index in range(1, len(piece))
    )
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    vocabulary = {token: index for index, token in enumerate(tokens)}
    unk_token = tokens[model.kinds.index(UNKNOWN)]
    return models.BPE(
        vocabulary,
        merges,
        unk_token=unk_token,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def get_piece_bytes(model: PieceModel) -> list[bytes]:
    """Return the UTF-8 bytes that each id decodes to."""
    special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: ""}
    return [
        (
            bytes.fromhex(piece[3:5])
            if kind == BYTE
            else special_surfaces.get(kind, piece.replace(MARKER, " ")).encode()
        )
        for piece, kind in zip(model.pieces, model.kinds)
    ]
