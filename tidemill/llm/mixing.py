"""Mix data sources by target weight into shuffled shards that each preserve the mixture.

Each source's documents are hash-partitioned into blocks of roughly equal size. Blocks are
reshuffled every epoch and sampled in order until the source reaches its target, which gives its
quota. A splitting tree distributes the quotas across shards, and each shard then shuffles its own
documents. Planning is done per block, so a large source is never collected or globally sorted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.expressions import (
    create_literal_df,
    pack_row,
    named_struct,
    unpack_row,
)
from tidemill.llm.splitting_tree import assign_blocks_to_shards
from tidemill.operators.columns import column
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordered import with_running_aggregate
from tidemill.plans.workspace import materialize

Source = str | None
Weights = Mapping[Source, float]

# Cap the number of sources, because per-source tables are collected and broadcast.
MOST_SOURCES = 10_000

_MIX_PLAN_SCHEMA = "name string, source int, source_size bigint, target double, blocks bigint, epochs int"

# Approximate number of blocks per slice when computing a source's running total.
_BLOCKS_PER_SLICE = 8_192


@dataclass(frozen=True)
class Mix:
    """The mixed documents (``rows``) and ``targets`` (``source``, ``source_size``, ``target``)."""

    rows: DataFrame
    targets: DataFrame


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, as a bigint. Null text counts as 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def list_sources(docs: DataFrame, source_column: str = "source") -> list[Source]:
    """Return the distinct sources in code point order, nulls last.

    Raises ``ValueError`` if there are more than ``MOST_SOURCES``.
    """
    source_rows = (
        docs.select(column(source_column).cast("string"))
        .distinct()
        .take(MOST_SOURCES + 1)
    )
    if len(source_rows) > MOST_SOURCES:
        raise ValueError(
            f"a mix takes {MOST_SOURCES} sources at most; group them first"
        )
    return sorted((name for (name,) in source_rows), key=_nulls_last_key)


def allocate_by_weight(
    total: Fraction, weights: Weights, limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's limit."""
    exact_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight
    }
    targets = dict.fromkeys(weights, Fraction(0))
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: limits[source] / exact_weights[source]
    ):
        targets[source] = min(
            Fraction(limits[source]), total * exact_weights[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_size: int = 2**14,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mix:
    """Sample ``scale`` times the total size of the listed sources, in proportion to ``weights``.

    ``size`` is the document size expression and defaults to the word count of ``text``. A document
    is sampled at most ``max_epochs`` times, and is repeated only after its entire source has been
    sampled once. Documents are never split, so a source can miss its target by half a document.

    The output has the input columns plus ``epoch``, ``shard`` and ``position`` within the shard,
    all zero-based. It is deterministic for the same documents and seed, regardless of partitioning.

    Use the key None to weight the null source. Sources missing from ``weights`` are excluded. A
    null size is treated as 0, and a source of size 0 contributes no rows. Within a source, rows
    with the same id, or with a null id, are sampled together as one document.
    """
    if len(weights) > MOST_SOURCES or min([scale, max_epochs, *weights.values()]) < 0:
        raise ValueError(
            f"a mix takes up to {MOST_SOURCES} sources, and no negative numbers"
        )
    spark = docs.sparkSession
    size = word_count(F.col("text")) if size is None else size
    packed_df = pack_row(
        docs,
        origin=column(source_column).cast("string"),
        key=F.xxhash64(F.lit(seed), column(id_column)),
        size=F.coalesce(size.cast("bigint"), F.lit(0)),
    )
    sizes_df = materialize(packed_df.drop("row"))
    plan_df = create_literal_df(
        spark,
        _build_mix_plan(sizes_df, weights, scale, max_epochs, block_size),
        _MIX_PLAN_SCHEMA,
    )

    block_members_df = _assign_blocks(sizes_df, plan_df)
    sampled_df = materialize(_sample_blocks(block_members_df, seed))
    quotas = dict(sampled_df.groupBy("source").count().collect())
    n_shards = max(math.ceil(sum(quotas.values()) / shard_blocks), 1)
    assignments_df = (
        sampled_df.join(
            assign_blocks_to_shards(spark, quotas, n_shards, seed).hint("merge"),
            ["source", "draw"],
        )
        .join(
            _fill_last_blocks(block_members_df, sampled_df), ["source", "draw"], "left"
        )
        .select("source", "block", "epoch", "shard", "only_keys")
    )

    block_docs_df = _assign_blocks(packed_df, plan_df).select(
        "row", "key", "source", "block"
    )
    mixed_df = (
        lookup_join(block_docs_df, assignments_df, ["source", "block"], "inner")
        .filter(
            F.col("only_keys").isNull() | F.array_contains("only_keys", F.col("key"))
        )
        .withColumn("lot", F.xxhash64("key", "source", "epoch"))
        # The window implies this repartition and sort, but is pruned if its column is unused.
        .repartition("shard")
        .sortWithinPartitions("shard", "lot")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("shard").orderBy("lot")) - 1,
        )
    )
    targets_df = plan_df.select(F.col("name").alias("source"), "source_size", "target")
    return Mix(unpack_row(mixed_df, "epoch", "shard", "position"), targets_df)


def _build_mix_plan(
    sizes_df: DataFrame,
    weights: Weights,
    scale: float,
    max_epochs: int,
    block_size: int,
) -> list[dict]:
    """Compute each source's id, size, target, block count and epoch count (rounded up)."""
    names = sorted(weights, key=_nulls_last_key)
    names_df = create_literal_df(
        sizes_df.sparkSession, [{"name": name} for name in names], "name string"
    )
    totals = (
        sizes_df.join(F.broadcast(names_df), F.col("origin").eqNullSafe(F.col("name")))
        .groupBy("name")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    )
    source_sizes = dict.fromkeys(names, 0) | {name: size for name, size, _ in totals}
    row_counts = dict.fromkeys(names, 1) | {name: n_rows for name, _, n_rows in totals}
    limits = {name: size * max_epochs for name, size in source_sizes.items()}
    targets = allocate_by_weight(
        Fraction(scale) * sum(source_sizes.values()), weights, limits
    )
    return [
        {
            "name": name,
            "source": source_id,
            "source_size": size,
            "target": float(targets[name]),
            # Add 1 to each row's size so that empty documents also count towards the block size.
            "blocks": math.ceil((size + row_counts[name]) / block_size),
            "epochs": math.ceil(targets[name] / max(size, 1)),
        }
        for source_id, (name, size) in enumerate(source_sizes.items())
    ]


def _assign_blocks(rows: DataFrame, plan_df: DataFrame) -> DataFrame:
    active_sources_df = F.broadcast(plan_df.filter(F.col("epochs") > 0))
    joined_df = rows.join(active_sources_df, F.col("origin").eqNullSafe(F.col("name")))
    return joined_df.withColumn("block", F.pmod("key", "blocks"))


def _sample_blocks(members: DataFrame, seed: int) -> DataFrame:
    """Sample each source's blocks, epoch by epoch, until their total size reaches its target.

    ``draw`` is the sampling order. If the last block would exceed the target, ``room`` is the size
    still needed from it.
    """
    shuffle_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "source", "epoch", "block"), 1
    )
    blocks_df = (
        members.groupBy("source", "block", "blocks", "epochs", "target")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("lot", shuffle_key)
    )
    n_slices = F.ceil(F.col("blocks") / _BLOCKS_PER_SLICE)
    slice_by = F.col("epoch") * (n_slices + 1) + F.floor(
        F.col("lot") / 2.0**63 * n_slices
    )
    window_args = (["epoch", "lot", "block"], ["source"], slice_by)
    blocks_df = with_running_aggregate(
        materialize(blocks_df), "reached", "sum", F.col("size"), *window_args
    )
    blocks_df = with_running_aggregate(
        blocks_df, "number", "sum", F.lit(1), *window_args
    )
    excess = F.col("reached") - F.col("target")
    return blocks_df.filter((excess <= 0) | (excess < F.col("size"))).select(
        "source",
        "block",
        "epoch",
        (F.col("number") - 1).alias("draw"),
        F.when(excess > 0, F.col("size") - excess).alias("room"),
    )


def _fill_last_blocks(members: DataFrame, sampled_df: DataFrame) -> DataFrame:
    """Select the document keys (``only_keys``) to keep from each source's final partial block.

    Documents that fit are added greedily. The smallest skipped document is then added too if it
    brings the total closer to the target.
    """

    def add_if_fits(acc: Column, document: Column) -> Column:
        size, key = document["size"], document["key"]
        keys = F.array_append(acc["keys"], key)
        added = named_struct(room=acc["room"] - size, keys=keys, spare=acc["spare"])
        skipped = acc.withField(
            "spare", F.least(acc["spare"], named_struct(size=size, key=key))
        )
        return F.when(size <= acc["room"], added).otherwise(skipped)

    def finalize_keys(acc: Column) -> Column:
        is_closer = acc["spare"]["size"] < 2 * acc["room"]
        extended_keys = F.array_append(acc["keys"], acc["spare"]["key"])
        return F.when(is_closer, extended_keys).otherwise(acc["keys"])

    initial_acc = named_struct(
        room=F.col("room"),
        keys=F.array().cast("array<bigint>"),
        spare=F.lit(None).cast("struct<size bigint, key bigint>"),
    )
    documents = F.sort_array(F.collect_list(F.struct("key", "size")))
    return (
        members.join(
            F.broadcast(sampled_df.filter(F.col("room").isNotNull())),
            ["source", "block"],
        )
        .groupBy("source", "draw", "room", "key")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "draw", "room")
        .agg(
            F.aggregate(documents, initial_acc, add_if_fits, finalize_keys).alias(
                "only_keys"
            )
        )
        .drop("room")
    )


def _nulls_last_key(name: Source) -> tuple[bool, str]:
    return name is None, name or ""
