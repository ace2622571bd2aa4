"""Language-independent character, word and line statistics for text."""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tidemill.llm.batches import from_matrix, iter_text_batches
from tidemill.llm.expressions import in_batches

_CHARACTER_CLASSES = (
    "other",
    "upper_case",
    "digit",
    "line_break",
    "punctuation",
    "symbol",
)

STATISTICS = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES[1:]),
    "log_characters",
    "log_word_length",
    "log_line_length",
    "plain_word_share",
    "repeated_word_share",
    "commonest_word_share",
    "stutter_share",
    "repeated_line_share",
)

# Punctuation common in prose. All other ASCII punctuation is classified as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"()-"

# Smoothing terms added to ratio denominators so that very short texts do not give extreme values.
_SMOOTHING_CHARACTERS = 24
_SMOOTHING_WORDS = 4


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` over the full text as an array of doubles; zeros if null or empty."""
    class_table = _build_character_class_table()

    def compute_statistics(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(arrays):
            yield from_matrix(
                np.array([_describe(text, class_table) for text in texts])
            )

    return in_batches(compute_statistics, "array<double>", text)


def _describe(text: str, class_table: np.ndarray) -> list[float]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        class_table.take(code_points, mode="clip"), minlength=len(_CHARACTER_CLASSES)
    )
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    n_chars = len(text) + _SMOOTHING_CHARACTERS
    n_words = len(words) + _SMOOTHING_WORDS
    return [
        *(class_counts[1:] / n_chars).tolist(),
        math.log1p(len(text)),
        math.log1p(len(text) / n_words),
        math.log1p(len(text) / max(len(lines), 1)),
        sum(map(str.isalpha, words)) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_chars,
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    """Map code points to classes. Those past the table, mostly ideographs, use its last entry."""
    return np.array(
        [_classify_character(chr(code_point)) for code_point in range(0x20001)],
        np.uint8,
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LMZ":
        name = "upper_case" if category == "Lu" else "other"
    elif category[0] == "N":
        name = "digit"
    elif character.isspace():
        name = "line_break" if character == "\n" else "other"
    elif category[0] == "P" and (
        character in _PROSE_PUNCTUATION or not character.isascii()
    ):
        name = "punctuation"
    else:
        name = "symbol"
    return _CHARACTER_CLASSES.index(name)
