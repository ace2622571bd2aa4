"""Find the maximal repeats in a corpus and list all of their occurrences."""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.expressions import bind, named_struct
from tidemill.llm.repeat_search import (
    BUCKET_LIMIT,
    MIN_LENGTH,
    SEGMENT_KEY,
    bucket_segments,
    get_text_bytes,
    pack_with_document_key,
    shift_position,
    scan_segments,
)
from tidemill.llm.suffix_array import Occurrences
from tidemill.operators.joins import lookup_join
from tidemill.plans.workspace import materialize_to_files

# Initial context size in bytes on each side of a repeat, and its growth factor after a full match.
_FIRST_REACH, _REACH_GROWTH = 64, 16


def find_repeats(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_length`` UTF-8 bytes.

    The output columns are ``repeat_id``, ``length``, ``n_occurrences``, the document id and the
    ``start`` byte offset. No returned repeat can be extended in either direction without losing an
    occurrence, and every repeated substring of ``min_length`` bytes is contained in a returned
    repeat with the same occurrence count. Repeats consisting entirely of more frequent repeats may
    be omitted, as there can be quadratically many. Nulls and duplicate ids are handled as in
    ``remove_repeats``.
    """
    rows = pack_with_document_key(docs, id_column, text_column)
    content = get_text_bytes(text_column)
    segments = bucket_segments(rows, content, min_length, bucket_limit, every_copy=True)
    members = scan_segments(
        segments, min_length, _iter_group_members, "offset bigint, length bigint"
    )
    substring = F.substring("bytes", F.col("offset") + 1, F.col("length"))
    matches = lookup_join(
        segments.distinct(), members.drop("first"), SEGMENT_KEY, "inner"
    ).select(
        F.md5(substring).alias("repeat_id"),
        "length",
        shift_position(F.col("offset")).alias("place"),
    )
    matches = materialize_to_files(matches, "repeat-pieces")
    merged = lookup_join(
        matches.drop("length"),
        _merge_overlapping_repeats(matches),
        ["repeat_id"],
        "inner",
    )
    texts = rows.select("document", content.alias("bytes"))
    maximal = reduce(DataFrame.unionByName, _extend_repeats(merged, texts))

    # Deduplicate: matches at both ends of a more frequent substring extend to the same repeat.
    first_positions = maximal.groupBy("repeat_id", "length").agg(
        F.min("place").alias("first")
    )
    deduped = first_positions.groupBy("first", "length").agg(
        F.min("repeat_id").alias("repeat_id")
    )
    groups = lookup_join(
        maximal, deduped.select("repeat_id"), ["repeat_id"], "left_semi"
    )
    doc_id = F.col("place.document.id").alias(id_column)
    return groups.select("repeat_id", "length", "n_occurrences", doc_id, "place.start")


def _iter_group_members(
    _: int, found: Iterator[Occurrences]
) -> Iterator[tuple[np.ndarray, dict]]:
    for batch in found:
        mask = ~batch.in_copies
        yield batch.segment[mask], {
            "offset": batch.offset[mask],
            "length": batch.length[mask],
        }


def _merge_overlapping_repeats(matches: DataFrame) -> DataFrame:
    """Merge overlapping repeats that always occur together, keeping the first repeat's id."""
    first_positions = matches.groupBy("repeat_id").agg(F.min("place").alias("first"))
    position_hash = F.xxhash64(
        "place.document", F.col("place.start") - F.col("first.start")
    )
    repeats = (
        lookup_join(matches, first_positions, ["repeat_id"], "inner")
        .groupBy("repeat_id", "length", "first.document", "first.start")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.bit_xor(position_hash).alias("places"),
        )
        .withColumn("end", F.col("start") + F.col("length"))
    )
    group_keys = ["document", "n_occurrences", "places"]
    window = Window.partitionBy(*group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*group_keys, "run")
        .agg(
            F.max(F.when(F.col("opens"), F.col("repeat_id"))).alias("repeat_id"),
            (F.max("end") - F.min("start")).alias("length"),
        )
        .select("repeat_id", "length", "n_occurrences")
    )


def _extend_repeats(repeats: DataFrame, texts: DataFrame) -> Iterator[DataFrame]:
    """Extend repeats past their segments while all occurrences match; yield them once maximal."""

    def common_prefix_length(min_hex: pa.Array, max_hex: pa.Array) -> pa.Array:
        pairs = zip(min_hex.to_pylist(), max_hex.to_pylist(), strict=True)
        return pa.array([len(commonprefix(pair)) // 2 for pair in pairs], pa.int64())

    # The longest common prefix of a set of strings equals that of its minimum and maximum.
    extension_aggs = [
        F.arrow_udf(common_prefix_length, "bigint")(F.min(side), F.max(side)).alias(
            side
        )
        for side in ("before", "after")
    ]
    before, after = F.col("before"), F.col("after")
    for context_size in (_FIRST_REACH * _REACH_GROWTH**step for step in count()):
        extensions = (
            _get_context_bytes(repeats, texts, context_size)
            .groupBy("repeat_id")
            .agg(*extension_aggs)
        )
        extended = lookup_join(repeats, extensions, ["repeat_id"]).select(
            "repeat_id",
            "n_occurrences",
            shift_position(-before).alias("place"),
            (before + F.col("length") + after).alias("length"),
            (F.greatest(before, after) < context_size).alias("stopped"),
        )
        extended = materialize_to_files(extended, "repeats")
        yield extended.filter("stopped")
        repeats = extended.filter("NOT stopped")
        if repeats.isEmpty():
            return


def _get_context_bytes(
    repeats: DataFrame, texts: DataFrame, context_size: int
) -> DataFrame:
    """Return the hex-encoded bytes ``before`` (reversed) and ``after`` each occurrence."""

    def get_context(text: Column, repeat: Column) -> Column:
        start = repeat["start"]
        size = F.least(repeat["start"], F.lit(context_size))
        return named_struct(
            repeat_id=repeat["repeat_id"],
            before=F.reverse(F.hex(F.substring(text, start - size + 1, size))),
            after=F.hex(
                F.substring(text, start + repeat["length"] + 1, F.lit(context_size))
            ),
        )

    repeat_list = F.collect_list(F.struct("repeat_id", "place.start", "length")).alias(
        "repeats"
    )
    by_document = repeats.groupBy("place.document").agg(repeat_list)
    contexts = bind(
        F.col("bytes"), lambda t: F.transform("repeats", lambda r: get_context(t, r))
    )
    return texts.join(by_document.hint("merge"), "document").select(F.inline(contexts))
