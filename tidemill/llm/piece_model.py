"""Reading a SentencePiece model file, and rebuilding it with the ``tokenizers`` library."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Protobuf field numbers for each message type.
_MODEL_FIELDS = {"pieces": 1, "trainer": 2, "normalizer": 3}
_PIECE_FIELDS = {"text": 1, "score": 2, "kind": 3}
_TRAINER_FIELDS = {
    "algorithm": 3,
    "marker_as_suffix": 24,
    "byte_fallback": 35,
    "unknown_surface": 44,
}
_NORMALIZER_FIELDS = {
    "character_map": 2,
    "dummy_prefix": 3,
    "trim_spaces": 4,
    "mark_spaces": 5,
}

# Low enough that literal text such as "<0x41>" is not encoded as the byte token of that name.
_BYTE_SCORE = -1e3


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The parts of a SentencePiece model needed for encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    trim_spaces: bool


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model with prefix space markers. Raise ``ValueError`` otherwise."""
    fields = list(_fields(content))
    entries = [
        _parse_message(value, _PIECE_FIELDS)
        for number, value in fields
        if number == _MODEL_FIELDS["pieces"]
    ]
    trainer = _parse_message(
        dict(fields).get(_MODEL_FIELDS["trainer"], b""), _TRAINER_FIELDS
    )
    normalizer = _parse_message(
        dict(fields).get(_MODEL_FIELDS["normalizer"], b""), _NORMALIZER_FIELDS
    )
    if not entries or trainer.get("algorithm", UNIGRAM) not in (UNIGRAM, BPE):
        raise ValueError("not a SentencePiece model of the unigram or BPE kind")
    if trainer.get("marker_as_suffix") or not normalizer.get("mark_spaces", True):
        raise ValueError("the SentencePiece model must mark the space before each word")
    return PieceModel(
        pieces=[_parse_piece(**entry) for entry in entries],
        algorithm=trainer.get("algorithm", UNIGRAM),
        byte_fallback=bool(trainer.get("byte_fallback")),
        unknown_surface=trainer.get("unknown_surface", " ⁇ ".encode()),
        character_map=normalizer.get("character_map", b""),
        dummy_prefix=bool(normalizer.get("dummy_prefix", True)),
        trim_spaces=bool(normalizer.get("trim_spaces", True)),
    )


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's token ids. Control tokens in the input are plain text."""
    # Normalization replaces every space, so a token that contains one can never match.
    tokens = [
        piece.text if piece.kind in (NORMAL, USER_DEFINED, BYTE) else f" {piece.text}"
        for piece in model.pieces
    ]
    unk_id = [piece.kind for piece in model.pieces].index(UNKNOWN)
    user_tokens = [piece.text for piece in model.pieces if piece.kind == USER_DEFINED]
    if model.algorithm == UNIGRAM:
        scores = [
            _BYTE_SCORE if piece.kind == BYTE else piece.score for piece in model.pieces
        ]
        vocab = list(zip(tokens, scores, strict=True))
        subword_model = models.Unigram(vocab, unk_id, model.byte_fallback)
    else:
        subword_model = models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            _derive_merges(model),
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
            ignore_merges=bool(user_tokens),
        )
    tokenizer = Tokenizer(subword_model)
    tokenizer.normalizer = _build_normalizer(model)
    if user_tokens:
        user_token_pattern = "|".join(
            map(re.escape, sorted(user_tokens, key=len, reverse=True))
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(user_token_pattern), "isolated"
        )
    return tokenizer


def decode_piece(model: PieceModel, piece: Piece) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    if piece.kind in (UNKNOWN, CONTROL):
        return model.unknown_surface if piece.kind == UNKNOWN else b""
    return piece.text.replace(SPACE_MARKER, " ").encode()


def _build_normalizer(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.trim_spaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _derive_merges(model: PieceModel) -> list[tuple[str, str]]:
    """Derive the BPE merge rules, which the model file does not store.

    Any two pieces that concatenate to a third form a merge, ordered by that piece's score, highest
    first.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    merges = [
        (text[:split], text[split:])
        for text in scores
        for split in range(1, len(text))
        if text[:split] in scores and text[split:] in scores
    ]
    # On tied scores, as in a run of spaces, prefer the longer left piece to merge left to right.
    return sorted(merges, key=lambda pair: (-scores["".join(pair)], -len(pair[0])))


def _parse_piece(text: bytes, score: bytes = bytes(4), kind: int = NORMAL) -> Piece:
    return Piece(text.decode(), struct.unpack("<f", score)[0], kind)


def _parse_message(
    content: bytes, field_numbers: dict[str, int]
) -> dict[str, int | bytes]:
    values = dict(_fields(content))
    return {
        name: values[number]
        for name, number in field_numbers.items()
        if number in values
    }


def _fields(content: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(content)
    while stream.tell() < len(content):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        elif wire_type in (1, 2, 5):
            yield number, _read_bytes(
                stream, {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )
        else:
            raise ValueError("not a SentencePiece model file")


def _read_varint(stream: BytesIO) -> int:
    value, shift, byte = 0, 0, 0x80
    while byte & 0x80:
        (byte,) = _read_bytes(stream, 1)
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value


def _read_bytes(stream: BytesIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise ValueError("the SentencePiece model file is cut short")
    return content
