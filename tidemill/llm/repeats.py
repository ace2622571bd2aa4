"""Exact substring deduplication that keeps the first occurrence of each repeat in a corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import from_matrix
from tidemill.llm.expressions import bind, unpack_row
from tidemill.llm.repeat_search import (
    BUCKET_LIMIT,
    MIN_LENGTH,
    SEGMENT_KEY,
    START_UNIT,
    bucket_segments,
    get_text_bytes,
    pack_with_document_key,
    scan_segments,
)
from tidemill.llm.suffix_array import Occurrences
from tidemill.operators.joins import lookup_join
from tidemill.plans.workspace import materialize_to_files


def remove_repeats(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Deduplicate substrings of at least ``min_length`` UTF-8 bytes, keeping the first occurrence.

    A byte is removed if it lies in a ``min_length``-byte window that also occurs earlier, either in
    the same document or in one with a smaller id. Matches may overlap but never cross documents.
    Adds the maximal ``removed_spans`` (zero-based, end-exclusive byte offsets) and the remaining
    bytes as ``kept``, which is binary because a span can end inside a multi-byte character.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result. Other rows with duplicate ids are ordered by text hash, and null ids sort last.
    """
    rows = pack_with_document_key(docs, id_column, text_column)
    content = get_text_bytes(text_column)
    segments = bucket_segments(
        rows, content, min_length, bucket_limit, every_copy=False
    )
    schema = "in_first array<bigint>, in_copies array<bigint>"
    removals = materialize_to_files(
        scan_segments(segments, min_length, _iter_removal_ranges, schema), "cuts"
    )
    span = F.when(F.col("place") == F.col("first"), F.col("in_first")).otherwise(
        F.col("in_copies")
    )
    packed_range = (F.col("place.start") + span[0]) * START_UNIT + span[1] - span[0]
    merged = F.arrow_udf(_merge_ranges, "array<struct<start int, end int>>")(
        F.collect_set(packed_range)
    )
    by_document = (
        lookup_join(segments.drop("bytes"), removals, SEGMENT_KEY, "inner")
        .filter(span[0] < span[1])
        # A numeric leading key lets the sort avoid struct comparisons.
        .groupBy("place.document.hash", "place.document")
        .agg(merged.alias("removed_spans"))
    )
    spans = materialize_to_files(by_document.drop("hash"), "removed-spans")
    results = (
        rows.join(spans.hint("merge"), "document", "left")
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn(
            "kept", bind(content, partial(_remove_spans, F.col("removed_spans")))
        )
    )
    return unpack_row(results, "removed_spans", "kept")


def _iter_removal_ranges(
    n_segments: int, found: Iterator[Occurrences]
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield the byte ranges to remove from each segment's first occurrence and its duplicates.

    A segment is less than twice as long as a repeat, so its repeats form one contiguous range.
    """
    spans = np.tile([START_UNIT, 0], (2, n_segments, 1))
    for batch in found:
        is_duplicate = ~batch.earliest
        indices = (
            batch.in_copies[is_duplicate].astype(np.intp),
            batch.segment[is_duplicate],
        )
        np.minimum.at(spans[..., 0], indices, batch.offset[is_duplicate])
        np.maximum.at(
            spans[..., 1], indices, (batch.offset + batch.length)[is_duplicate]
        )
    rows = np.flatnonzero(spans[..., 1].any(axis=0))
    yield rows, {
        "in_first": from_matrix(spans[0, rows]),
        "in_copies": from_matrix(spans[1, rows]),
    }


def _merge_ranges(stretches: pa.Array) -> pa.Array:
    """Merge the overlapping or adjacent packed ranges in each list into sorted, disjoint spans."""
    rows = stretches.value_parent_indices().to_numpy()
    packed = stretches.flatten().to_numpy()
    starts, sizes = np.divmod(packed[np.lexsort([packed, rows])], START_UNIT)
    # Offset each list into its own numeric range so that one pass can merge them all.
    row_bases = rows.astype(np.int64) << 32
    max_ends = np.maximum.accumulate(row_bases + starts + sizes)
    is_start = np.append(True, (row_bases + starts)[1:] > max_ends[:-1])
    ends = (max_ends - row_bases)[np.roll(is_start, -1)]
    spans = pa.record_batch(
        {"start": starts[is_start].astype(np.int32), "end": ends.astype(np.int32)}
    )
    offsets = np.searchsorted(rows[is_start], np.arange(len(stretches) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, spans.to_struct_array())


def _remove_spans(spans: Column, content: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    # array_join only accepts strings. Casting to string and back preserves the bytes.
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(content, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")
