"""Exact search for repeated substrings in a corpus, using suffix arrays.

A corpus-wide suffix array would not fit on one machine, and most of it would be unused. Instead:

1. Split texts into segments so that identical windows fall in segments with the same anchor. Only
   anchors are shuffled, and a segment with a unique anchor cannot contain a repeat.
2. Fetch the remaining segments and deduplicate them, regardless of the number of copies.
3. Build an enhanced suffix array over each anchor's segments to find their maximal repeats. For
   skewed anchors, such as those in boilerplate text, first rerun step 1 on individual windows.
4. Join the repeats in the deduplicated segments back to every occurrence of those segments.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.llm.batches import (
    Batches,
    expand_counts,
    is_group_start,
    iter_utf8_batches,
    rebatch_by_group,
)
from tidemill.llm.expressions import (
    bind,
    limit_arrow_batch_size,
    pack_row,
    named_struct,
)
from tidemill.llm.segments import Segmenter
from tidemill.llm.suffix_array import EnhancedSuffixArray, Occurrences
from tidemill.operators.columns import column
from tidemill.operators.joins import lookup_join
from tidemill.plans.workspace import materialize_to_files

MIN_LENGTH = 100
BUCKET_LIMIT = 4_096

# Identical segments share this key. The digest only needs to be unique within an anchor.
SEGMENT_KEY = ["anchor", "digest"]

# A byte range is packed into one integer for the shuffle: start * START_UNIT + size.
START_UNIT = 2**20

# Task memory is quadratic in min_length, since both suffix count and suffix length scale with it.
_MAX_WINDOW_LENGTH = 2_048
_SUFFIX_BYTES_PER_BATCH = 10**7


def pack_with_document_key(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Pack each row and add a ``document`` key that identifies it and sorts in corpus order."""
    doc_id = column(id_column)
    digest = F.xxhash64(doc_id, F.coalesce(column(text_column), F.lit("")))
    return pack_row(
        docs, document=named_struct(last=doc_id.isNull(), id=doc_id, hash=digest)
    )


def get_text_bytes(text_column: str) -> Column:
    """Return a packed row's text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("row")[text_column], F.lit("")).cast("binary")


def shift_position(offset: Column) -> Column:
    """Return the ``place`` struct (document, start) with its start shifted by ``offset`` bytes."""
    return F.col("place").withField("start", F.col("place.start") + offset)


def bucket_segments(
    rows: DataFrame, content: Column, min_length: int, limit: int, every_copy: bool
) -> DataFrame:
    """Return the segments that share an anchor, splitting skewed anchors by window.

    If ``every_copy`` is false, only the first occurrence of a duplicated segment is split. Its
    duplicates only need to be compared with that occurrence, so they get a dedicated anchor.
    """
    if not 0 < min_length <= _MAX_WINDOW_LENGTH:
        raise ValueError(
            f"the least length must be from 1 to {_MAX_WINDOW_LENGTH} bytes"
        )
    doc_start = named_struct(document=F.col("document"), start=F.lit(0).cast("bigint"))
    texts = rows.select(doc_start.alias("place"), content.alias("bytes"))
    segmenter = Segmenter(min_length, max(min_length // 3, 1), join_runs=not every_copy)
    segments = _find_shared_segments(texts, segmenter)

    counts = segments.select(SEGMENT_KEY).distinct().groupBy("anchor").count()
    skewed_anchors = materialize_to_files(
        counts.filter(F.col("count") > limit), "crowded-anchors"
    )
    if skewed_anchors.isEmpty():
        return segments
    with_counts = lookup_join(segments, skewed_anchors, ["anchor"])
    unsplit = with_counts.filter(F.col("count").isNull()).drop("count")
    skewed = with_counts.filter(F.col("count").isNotNull()).drop("count")
    if not every_copy:
        unsplit = unsplit.unionByName(
            skewed.withColumn("anchor", F.xxhash64("digest", "bytes"))
        )
        skewed = skewed.groupBy("bytes").agg(F.min("place").alias("place"))
    windows = _find_shared_segments(
        skewed, replace(segmenter, anchor_length=min_length)
    )
    return unsplit.unionByName(windows)


def _find_shared_segments(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Segment the texts and materialize the segments whose anchor occurs more than once.

    The input has ``bytes`` and their start position, ``place``. The output has the same two
    columns, plus ``anchor`` and ``digest``.
    """
    limit_arrow_batch_size(texts.sparkSession)
    texts = texts.withColumn("hash", F.xxhash64("place"))
    anchors = texts.select("hash", "bytes").mapInArrow(
        partial(_extract_anchors, segmenter),
        "anchor bigint, copy bigint, hash bigint, stretch bigint",
    )
    # Salt by copy number, so a hot anchor's window partition gets at most two rows per batch.
    batches_with_anchor = F.count("*").over(
        Window.partitionBy("anchor", F.shiftright("copy", 1))
    )
    candidates = (
        anchors.withColumn("batches", batches_with_anchor)
        .filter((F.col("copy") > 0) | (F.col("batches") > 1))
        .groupBy("hash")
        .agg(F.collect_set(F.struct("anchor", "stretch")).alias("wanted"))
    )

    def extract(text: Column, segment: Column) -> Column:
        start = F.floor(segment["stretch"] / START_UNIT)
        size = segment["stretch"] % START_UNIT
        content = F.substring(text, start + 1, size)
        return named_struct(
            anchor=segment["anchor"], bytes=content, place=shift_position(start)
        )

    extracted = bind(
        F.col("bytes"), lambda text: F.transform("wanted", lambda s: extract(text, s))
    )
    segments = texts.join(candidates.hint("merge"), "hash").select(F.inline(extracted))
    # On a hash collision, two texts also get each other's ranges. This adds no false positives.
    complete = segments.filter(F.length("bytes") >= segmenter.length)
    return materialize_to_files(
        complete.withColumn("digest", F.xxhash64("bytes")), "segments"
    )


def _extract_anchors(segmenter: Segmenter, batches: Batches) -> Batches:
    """Emit one row per segment.

    ``copy`` is 0 if the anchor is unique in the batch, and a 1-based occurrence number otherwise.
    """
    for batch in batches:
        texts = chain.from_iterable(iter_utf8_batches([batch["bytes"]]))
        chunks = [
            (
                anchors,
                np.full(len(anchors), digest),
                starts * START_UNIT + sizes,
                is_merged,
            )
            for digest, text in zip(batch["hash"].to_pylist(), texts, strict=True)
            for anchors, starts, sizes, is_merged in segmenter.cut(text)
        ]
        if chunks:
            columns = [np.concatenate(values) for values in zip(*chunks, strict=True)]
            order = np.argsort(columns[0], kind="stable")
            anchors, digests, packed_ranges, is_merged = (
                values[order] for values in columns
            )
            counts = np.diff(
                np.flatnonzero(is_group_start(anchors)), append=len(anchors)
            )
            anchor_idx, copy_idx = expand_counts(counts)
            copy_numbers = np.where(
                (counts[anchor_idx] > 1) | is_merged, copy_idx + 1, 0
            )
            names = ["anchor", "copy", "hash", "stretch"]
            yield pa.record_batch(
                [anchors, copy_numbers, digests, packed_ranges], names
            )


def scan_segments(
    segments: DataFrame,
    min_length: int,
    build_results: Callable[
        [int, Iterator[Occurrences]], Iterator[tuple[np.ndarray, dict]]
    ],
    result_schema: str,
) -> DataFrame:
    """Find each anchor's maximal repeats and emit ``build_results`` rows by distinct segment."""
    first, last = F.min("place"), F.max("place")
    deduped = (
        segments.groupBy(*SEGMENT_KEY, "bytes")
        .agg(first.alias("first"), (first != last).alias("has_copies"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "first")
    )
    key_names = [*SEGMENT_KEY, "first"]

    def scan(batches: Batches) -> Batches:
        for table in rebatch_by_group(
            batches, ["anchor"], _SUFFIX_BYTES_PER_BATCH // min_length**2
        ):
            buckets = np.cumsum(is_group_start(table["anchor"].to_numpy()))
            texts = table["bytes"].to_pylist()
            has_copies = table["has_copies"].to_numpy()
            occurrences = EnhancedSuffixArray(
                texts, buckets, has_copies, min_length
            ).occurrences()
            for row_indices, result_columns in build_results(len(table), occurrences):
                key_columns = {
                    name: table[name].take(row_indices) for name in key_names
                }
                yield from pa.table(key_columns | result_columns).to_batches()

    schema = StructType(
        [*deduped.select(key_names).schema, *StructType.fromDDL(result_schema)]
    )
    return deduped.mapInArrow(scan, schema)
