"""SentencePiece encoding and decoding of whole documents using the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidemill.llm.batches import slice_by_size, iter_text_batches
from tidemill.llm.expressions import BATCH_BYTES, in_batches, pack_row, unpack_row
from tidemill.llm.piece_model import (
    SPACE_MARKER,
    build_tokenizer,
    parse_model,
    decode_piece,
)
from tidemill.llm.tokenizer_files import read_tokenizer_file
from tidemill.operators.columns import column

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# The tokenizer is fastest on short texts, and uses on the order of 100 bytes of memory per token.
_WORDS_PER_TEXT = 64
_CHARS_PER_BATCH = 2**16
_TOKENS_PER_BATCH = 2**17

# Safe as a delimiter because this byte never occurs in valid UTF-8.
_WORD_BREAK = 0xFF


def encode_documents(
    docs: DataFrame,
    model_file: str = DEFAULT_MODEL_FILE,
    *,
    text_column: str = "text",
    threads: int = 2,
    verify: bool = True,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, including duplicates, without a shuffle.

    ``verify`` adds two checks: ``parity`` is true if the SentencePiece library produces the same
    ids, and ``round_trip`` is true if the ids decode to exactly the original text. The round trip
    fails if the model normalises the text or the text contains a literal space marker (U+2581).

    Null and empty texts produce no tokens. No BOS or EOS token is added, and a literal "<s>" is
    treated as plain text. Each task uses ``threads`` threads; set ``spark.task.cpus`` to match.
    """
    model_bytes = _load_validated_model(model_file)

    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
        codec = PieceCodec(model_bytes)
        reference = SentencePieceProcessor(model_proto=model_bytes) if verify else None
        for texts in iter_text_batches(arrays, BATCH_BYTES):
            ids = codec.encode(texts)
            for chunk in slice_by_size(
                ids.value_lengths().to_numpy(), _TOKENS_PER_BATCH
            ):
                results = {
                    "token_ids": ids[chunk],
                    "n_tokens": ids[chunk].value_lengths(),
                }
                if verify:
                    actual_ids = (row.values.to_numpy().tolist() for row in ids[chunk])
                    results["parity"] = [
                        *map(eq, actual_ids, map(reference.encode, texts[chunk]))
                    ]
                    results["round_trip"] = [
                        *map(eq, codec.decode(ids[chunk]), texts[chunk])
                    ]
                yield pa.record_batch(results).to_struct_array()
            pa.default_memory_pool().release_unused()

    checks = ", parity boolean, round_trip boolean" if verify else ""
    results = in_batches(
        encode, f"token_ids array<int>, n_tokens int{checks}", column(text_column)
    )
    encoded = pack_row(docs, encoded=results).select("row", "encoded.*")
    return unpack_row(encoded, *encoded.columns[1:])


def decode_documents(
    docs: DataFrame,
    model_file: str = DEFAULT_MODEL_FILE,
    *,
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids into a ``text`` column.

    Control tokens and null ids are skipped, and a null list decodes to an empty string.
    Out-of-vocabulary ids decode to the unknown token, and invalid UTF-8 bytes to U+FFFD.
    """
    model_bytes = _load_validated_model(model_file)

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_bytes)
        for ids in arrays:
            yield pa.array(codec.decode(ids), pa.string())

    ids = column(ids_column).cast("array<int>")
    return docs.withColumn("text", in_batches(decode, "string", ids))


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model. Each task builds its own instance."""

    def __init__(self, model_bytes: bytes):
        self._model = model = parse_model(model_bytes)
        self._tokenizer = build_tokenizer(model)
        surfaces = [decode_piece(model, piece) for piece in model.pieces]
        self._surfaces = pa.array([*surfaces, model.unknown_surface], pa.binary())
        self._markers = np.array(
            [piece.text.count(SPACE_MARKER) for piece in model.pieces]
        )
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in model.pieces
        )
        normalises = model.character_map or model.trim_spaces
        has_marker = self._tokenizer.token_to_id(SPACE_MARKER) is not None
        self._by_word = (
            model.dummy_prefix and has_marker and not (spans_words or normalises)
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token ids, encoding each distinct word once if the model allows it."""
        if not self._by_word:
            return self._encode_whole(texts)
        words = _split_words(texts)
        distinct = words.flatten().dictionary_encode()
        ids = self._encode_words(distinct.dictionary.cast(pa.string())).take(
            distinct.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        unk_id = len(self._surfaces) - 1
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, unk_id))
        surfaces = self._surfaces.take(
            pc.if_else(in_range, flat_ids, unk_id)
        ).fill_null(b"")
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        prefix = b" " if self._model.dummy_prefix else b""
        return [
            text.removeprefix(prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        list_type = pa.list_(pa.int32())
        batches = (
            self._tokenizer.encode_batch_fast(texts[chunk], add_special_tokens=False)
            for chunk in slice_by_size(
                np.fromiter(map(len, texts), np.int64), _CHARS_PER_BATCH
            )
        )
        ids = [
            pa.array([encoding.ids for encoding in batch], list_type)
            for batch in batches
        ]
        return pa.chunked_array(ids, list_type).combine_chunks()

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode concatenated words, then split the ids by word by counting space markers."""
        ids = self._encode_whole(
            [*_join_words(words.to_numpy(zero_copy_only=False))]
        ).flatten()
        space_counts = pc.count_substring(words, " ").to_numpy()
        has_prefix = pc.binary_length(words).to_numpy() > 0
        marker_cumsum = np.cumsum(self._markers[ids.to_numpy()])
        ends = np.searchsorted(
            marker_cumsum, np.cumsum(space_counts + has_prefix), side="right"
        )
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)


def _split_words(texts: list[str]) -> pa.ListArray:
    """Split texts on isolated spaces. The next word's dummy prefix restores each removed space."""

    def mark_breaks(text: str) -> bytes:
        data = np.frombuffer(
            bytearray(text.replace(SPACE_MARKER, " "), "utf-8"), np.uint8
        )
        is_space = data == ord(" ")
        data[1:-1][is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]] = _WORD_BREAK
        return data.tobytes()

    return pc.split_pattern(
        pa.array(map(mark_breaks, texts), pa.binary()), bytes([_WORD_BREAK])
    )


def _join_words(words: Iterable[str]) -> Iterator[str]:
    """Join words into short texts.

    A word with trailing spaces ends its text, so those spaces cannot merge into the next word.
    """
    buffer = []
    for word in filter(None, words):
        buffer.append(word)
        if len(buffer) == _WORDS_PER_TEXT or word[-1] == " ":
            yield " ".join(buffer)
            buffer = []
    yield " ".join(buffer)


def _load_validated_model(model_file: str) -> bytes:
    """Read and validate the model file, failing fast before any task starts."""
    model_bytes = read_tokenizer_file(model_file)
    parse_model(model_bytes)
    return model_bytes
