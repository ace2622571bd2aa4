"""Compare the rebuilt tokenizers with the SentencePiece library. Small test models are hand-built."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tidemill.llm import piece_model
from tidemill.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
)
from tidemill.llm.sentence_pieces import (
    DEFAULT_MODEL_FILE,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tidemill.llm.tokenizer_files import read_tokenizer_file
from tidemill.sources.formats import from_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "<s>x</s><unk>",
    "<0x41>",
    "tab\tand\r\nline",
    "🦩𠀀\x00é",
    "١٢ 34",
]


def encode_proto_field(field_number, value):
    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def build_small_model(algorithm, byte_fallback, normalizer=b""):
    subwords = "▁ a b c ▁a ab bc ▁ab abc cab ▁▁ aa".split()
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("[x]", 0.0, USER_DEFINED),
    ]
    pieces += [
        (subword, -((i + 2) ** 0.6), NORMAL) for i, subword in enumerate(subwords)
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    entries = (
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, score)
        + encode_proto_field(3, kind)
        for text, score, kind in pieces
    )
    trainer_spec = encode_proto_field(3, algorithm) + encode_proto_field(
        35, int(byte_fallback)
    )
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normalizer)
    )


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(DEFAULT_MODEL_FILE))


def test_default_model_matches_sentencepiece_and_round_trips(original):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"a{' ' * n}b" for n in range(70)),
        generate_text("long", 150_000),
        "ab" * 9_000,
    ]
    codec = PieceCodec(read_tokenizer_file(DEFAULT_MODEL_FILE))
    token_ids = codec.encode(texts)
    assert token_ids.to_pylist() == original.encode(texts)
    assert codec.decode(token_ids) == texts


def test_random_whitespace_and_metaspace_markers_match_sentencepiece(original):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("  ▁\nthe🦩", k=length % 12)) for length in range(5_000)
    ]
    codec = PieceCodec(read_tokenizer_file(DEFAULT_MODEL_FILE))
    assert codec.encode(texts).to_pylist() == original.encode(texts)
    assert codec.encode(["", ""]).to_pylist() == [[], []]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize(
    "normalizer",
    [b"", encode_proto_field(3, 0), encode_proto_field(4, 0)],
    ids=["all", "bare", "wide"],
)
def test_codec_uses_model_scores_and_settings(algorithm, byte_fallback, normalizer):
    rng = random.Random(0)
    fragments = ["ab", "c", "cab", "b", " a", "  b", "é", "<s>", "[x]"]
    texts = ["", "a ", *("".join(rng.sample(fragments, 6)) for _ in range(300))]
    model_proto = build_small_model(algorithm, byte_fallback, normalizer)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert PieceCodec(model_proto).encode(texts).to_pylist() == expected


def test_codec_applies_model_character_map():
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    model_proto = build_small_model(
        UNIGRAM,
        True,
        normalizer_spec
        + encode_proto_field(3, 1)
        + encode_proto_field(4, 1)
        + encode_proto_field(5, 1),
    )
    codec = PieceCodec(model_proto)
    texts = ["ａｂｃ　 ﬁ\t"]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert codec.encode(texts).to_pylist() == expected
    assert codec.decode(codec.encode(texts)) == ["abc fi"]


@pytest.mark.parametrize("content", [b"", b"plain text", build_small_model(4, False)])
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError, match="SentencePiece model"):
        piece_model.parse_model(content)


def test_every_row_is_encoded_and_verified(spark, original):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, "a▁b", generate_text(0, 200_000)]),
        (0, ""),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "encoded"
    ).coalesce(2)
    encoded_df = encode_documents(docs_df)
    assert rows(encoded_df, "doc_id", "token_ids", "parity", "round_trip") == [
        (doc_id, original.encode(text or ""), True, text != "a▁b")
        for doc_id, text in rows(docs_df, "doc_id", "text")
    ]
    assert_conflicting_columns_preserved(encoded_df)
    assert not rows(
        encode_documents(create_documents_df(spark, []), verify=False), "n_tokens"
    )


def test_decode_handles_null_empty_special_and_invalid_token_ids(spark, original):
    hello_ids = original.encode("Hello")
    token_id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, *hello_ids],
        [*hello_ids, 0, -1, 99_999],
        [3 + 0xC3],
    ]
    tokens_df = from_rows(
        spark, list(enumerate(token_id_lists)), "number int, token_ids array<int>"
    )
    decoded = rows(decode_documents(tokens_df.coalesce(1)), "number", "text")
    assert [text for _, text in decoded] == [
        "",
        "",
        "Hello",
        "Hello",
        "Hello" + " ⁇ " * 3,
        "�",
    ]
    assert (
        PieceCodec(build_small_model(BPE, True)).decode(
            pa.array([], pa.list_(pa.int32()))
        )
        == []
    )
