"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

If the bits are split into ``radius + 1`` blocks, two fingerprints within the radius match on at
least one block (Manku, Jain and Das Sarma, 2007). Fingerprints are therefore bucketed by block and
compared only within a bucket. Oversized buckets are split recursively on their remaining bits, so
the search is exact and each task holds a bounded number of fingerprints in memory.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemill.llm.batches import (
    Batches,
    is_group_start,
    iter_utf8_batches,
    rebatch_by_group,
)
from tidemill.llm.bit_planes import BITS, find_close_pairs, to_bits
from tidemill.llm.components import connected_components, union_components
from tidemill.llm.expressions import in_batches, create_literal_df, pack_row, unpack_row
from tidemill.operators.columns import column
from tidemill.operators.joins import lookup_join
from tidemill.operators.rows import deduplicate
from tidemill.plans.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_LIMIT = 4_096

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_FINGERPRINTS_PER_BATCH = 2**14

# A bucket is identified by a bitmask and the masked value (`part`) that its fingerprints share.
_BUCKET_KEY = ["part", "mask"]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. Text shorter than
    ``shingle_words`` words forms a single shingle; null text or text without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_utf8_batches(arrays):
            bits = np.array([_majority_bits(text, shingle_words) for text in texts])
            yield pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return in_batches(compute_fingerprints, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the minimum id in the connected component. Texts without words get no
    special treatment. Rows that share an id are still matched by text only. ``component_id`` is
    null only if every id in the component is null.
    """
    groups_df = materialize(
        _assign_duplicate_groups(
            docs, id_column, text_column, shingle_words, radius, bucket_limit
        )
    )
    min_ids_df = groups_df.groupBy("group").agg(F.min("id").alias("component_id"))
    labeled_df = lookup_join(groups_df, min_ids_df, ["group"])
    return labeled_df.select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep one unmodified row per component of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and exact duplicates are reduced to one row.
    """
    groups_df = _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, radius, bucket_limit
    )
    canonical_df = deduplicate(
        groups_df, ["group"], [F.col("id").asc_nulls_last(), "digest"]
    )
    keep_keys_df = canonical_df.select(F.struct("id", "digest").alias("identity"))
    candidates_df = pack_row(
        docs, identity=F.struct(*_identity_columns(id_column, text_column))
    )
    # Deduplicate and join on the same key, so the texts are shuffled once and without duplicates.
    deduped_df = deduplicate(candidates_df, ["identity"], ["identity"])
    return unpack_row(
        deduped_df.join(keep_keys_df.hint("merge"), "identity", "left_semi")
    )


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return (``node``, ``other``) edges that span each component of near-duplicate fingerprints.

    Each bucket emits at most one edge per fingerprint, however many matching pairs it contains.
    """
    if not 0 <= radius < BITS or bucket_limit < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and a bucket hold 2 ** radius at least"
        )
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    buckets_df = reduce(
        DataFrame.unionByName, _build_bounded_buckets(distinct_df, radius, bucket_limit)
    )
    sorted_df = buckets_df.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY, "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_link_buckets, radius), "node bigint, other bigint"
    )


def _identity_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        column(id_column).alias("id"),
        F.xxhash64(column(text_column)).alias("digest"),
    ]


def _assign_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    radius: int,
    bucket_limit: int,
) -> DataFrame:
    """Return each row's identity, fingerprint and ``group`` (its component's min fingerprint)."""
    fingerprint = simhash(column(text_column), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(*_identity_columns(id_column, text_column), fingerprint)
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, radius, bucket_limit)
    )
    joined_df = lookup_join(
        fingerprints_df, components_df.toDF("fingerprint", "group"), ["fingerprint"]
    )
    return joined_df.withColumn("group", F.coalesce("group", "fingerprint"))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += to_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def _build_bounded_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Replicate fingerprints into size-limited buckets; pairs within ``radius`` share a bucket."""
    buckets_df, masks = fingerprints_df.withColumn("mask", F.lit(0).cast("bigint")), [0]
    while True:
        # The number of masks depends on the radius alone, not on the data.
        refinements = [
            {"mask": mask, "finer": _refine_mask(mask, radius)} for mask in masks
        ]
        masks_df = create_literal_df(
            buckets_df.sparkSession, refinements, "mask bigint, finer array<bigint>"
        )
        buckets_df = (
            buckets_df.join(F.broadcast(masks_df), "mask")
            .select("fingerprint", F.explode("finer").alias("mask"))
            .withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized_df = materialize(
            buckets_df.groupBy(_BUCKET_KEY)
            .count()
            .filter(F.col("count") > bucket_limit)
        )
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        if not masks:
            yield buckets_df
            return
        counted_df = materialize(lookup_join(buckets_df, oversized_df, _BUCKET_KEY))
        yield counted_df.filter(F.col("count").isNull()).drop("count")
        buckets_df = (
            counted_df.filter(F.col("count").isNotNull())
            .select("fingerprint", "mask")
            .distinct()
        )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` blocks of its unset bits, as signed integers."""
    unset_bits = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return sorted(
        {mask | sum(unset_bits[start :: radius + 1]) for start in range(radius + 1)}
    )


def _link_buckets(radius: int, batches: Batches) -> Batches:
    for table in rebatch_by_group(batches, _BUCKET_KEY, _FINGERPRINTS_PER_BATCH):
        fingerprints = table["fingerprint"].to_numpy()
        bucket_ids = np.cumsum(
            is_group_start(*(table[key].to_numpy() for key in _BUCKET_KEY))
        )
        bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
        roots = np.arange(len(table))
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            union_components(roots, left, right)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "node": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )
