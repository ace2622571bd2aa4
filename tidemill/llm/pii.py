"""Detect and redact PII using regex patterns, validators and context-based scoring."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import iter_text_batches
from tidemill.llm.expressions import in_batches
from tidemill.llm.recognizers import RECOGNIZERS, Recognizer
from tidemill.operators.columns import column

MIN_SCORE = 0.5

# Positive context words in this window raise a span's score; otherwise, negative ones lower it.
_CHARS_BEFORE, _CHARS_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.3, 0.2

_WORD_PATTERN = regex.compile(r"\b\p{L}+")


class Span(NamedTuple):
    """A PII match with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def find_personal_data(
    docs: DataFrame,
    *,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii_spans`` column by running :func:`find_spans` on each row's full text.

    Duplicate rows are kept. Null and empty texts have no spans. Runtime is linear in text length.
    """

    def detect_pii(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field_types = [pa.string(), pa.int32(), pa.int32(), pa.float64()]
        arrow_type = pa.list_(pa.struct(zip(Span._fields, field_types, strict=True)))
        for texts in iter_text_batches(arrays):
            yield pa.array(
                [find_spans(text, recognizers, min_score) for text in texts], arrow_type
            )

    return_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.withColumn(
        "pii_spans", in_batches(detect_pii, return_type, column(text_column))
    )


def redact_personal_data(
    docs: DataFrame,
    *,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII match with a placeholder for its kind, such as ``[EMAIL]``.

    No rows are dropped. Overlapping spans are merged and take the first span's kind. Null texts
    and texts without matches are left unchanged.
    """

    def redact_pii(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(arrays):
            detections = (
                (text, find_spans(text, recognizers, min_score)) for text in texts
            )
            redacted = [
                _redact_spans(text, spans) if spans else None
                for text, spans in detections
            ]
            yield pa.array(redacted, pa.string())

    text = column(text_column)
    return docs.withColumn(
        text_column, F.coalesce(in_batches(redact_pii, "string", text), text)
    )


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return validated spans scoring at least ``min_score``, ordered by recognizer, then start.

    Each recognizer uses its leftmost non-overlapping matches. A match that fails validation is
    dropped and is not retried from a later offset.
    """
    hint_matches = {
        hint: hint.search(text) for hint in {rec.hint for rec in recognizers}
    }
    spans: list[Span] = []
    for recognizer in (rec for rec in recognizers if hint_matches[rec.hint]):
        excluded_ends = {
            span.end for span in spans if span.kind == recognizer.yields_to
        }
        for match in recognizer.pattern.finditer(text):
            start = match.start()
            end = match.start() + recognizer.confirm(match[0])
            if end > start and end not in excluded_ends:
                score = _score_match(recognizer, text, start, end)
                if score >= min_score:
                    spans.append(Span(recognizer.kind, start, end, score))
    return spans


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    words_before = _WORD_PATTERN.findall(text, max(start - _CHARS_BEFORE, 0), start)
    context_words = {
        word.lower()
        for word in words_before + _WORD_PATTERN.findall(text, end, end + _CHARS_AFTER)
    }
    if context_words & recognizer.words_for:
        return min(round(recognizer.score + _SUPPORT, 2), 1.0)
    if context_words & recognizer.words_against:
        return round(recognizer.score - _DOUBT, 2)
    return recognizer.score


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
