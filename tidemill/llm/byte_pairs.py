"""Byte-level BPE tokenization from a ranks file, with token IDs packed as bytes."""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from tidemill.llm.batches import iter_text_batches
from tidemill.llm.expressions import in_batches

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that splits text into words. BPE merges apply only within a word.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SINGLE_SPACE_PATTERN = re.compile(r"(?<=\w) (?=\w)")
_CHUNK_CHARS = 2**16
# The regex engine overflows its stack on much longer runs of whitespace.
_MAX_CHUNK_CHARS = 2**18


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary built from a ranks file's contents. End-of-text follows the last rank."""

    ranks_file: bytes
    pattern: str = WORD_PATTERN

    @property
    def end_of_text(self) -> int:
        """The token ID appended to every document."""
        return len(self.ranks_file.split()) // 2

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype that fits all token IDs."""
        return "<u2" if self.end_of_text < 2**16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding for this vocabulary."""
        entries = (line.split() for line in self.ranks_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: Column) -> Column:
        """Encode text as packed token IDs followed by ``end_of_text``. Null is treated as empty.

        A run of roughly 200,000 characters with no space between words is forcibly split. This can
        change the token IDs at the split point, but not the decoded text.
        """

        def encode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            eot = np.array([self.end_of_text], self.dtype)
            for texts in iter_text_batches(arrays):
                token_ids = (
                    np.concatenate([*_encode(encoding, text), eot]) for text in texts
                )
                yield pa.array(
                    [ids.astype(eot.dtype).tobytes() for ids in token_ids], pa.binary()
                )

        return in_batches(encode_batches, "binary", text)


def _encode(encoding: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    for segment in _split_at_word_boundaries(text):
        for start in range(0, len(segment), _MAX_CHUNK_CHARS):
            chunk = segment[start : start + _MAX_CHUNK_CHARS]
            yield encoding.encode_to_numpy(chunk, disallowed_special=())


def _split_at_word_boundaries(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SINGLE_SPACE_PATTERN.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
