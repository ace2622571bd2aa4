"""Approximate maximum inner product search (MIPS) using a permutation index.

Each vector is stored with an ordered list of its nearest pivots. Vectors are partitioned by nearest
pivot into shards of roughly equal size, and a query is routed to the shards of its own nearest
pivots. Within a shard, an inverted index ranks the vectors by footrule distance and the top
candidates are scored exactly.

The number of pivots to probe and candidates to score depends on the data, so neither is a
parameter. Both are tuned against brute-force results for a sample of the queries.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import from_matrix, to_matrix
from tidemill.llm.expressions import create_literal_df
from tidemill.llm.permutations import (
    InvertedIndex,
    choose_pivots,
    normalize_vectors,
    find_nearest_pivots,
)
from tidemill.operators.columns import column
from tidemill.operators.joins import lookup_join
from tidemill.operators.rows import deduplicate, top_k
from tidemill.plans.workspace import materialize, materialize_to_files

logger = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata sent to every task. Its size is independent of the dataset size."""

    pivots: np.ndarray
    prefix: int
    # Start offset of each pivot's cell, with vectors ordered by nearest pivot, plus the end offset.
    cell_starts: np.ndarray
    shard_rows: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.pivots.shape[1]

    @property
    def n_shards(self) -> int:
        """The number of equal-sized shards in the index."""
        return math.ceil(self.cell_starts[-1] / self.shard_rows)

    def shards_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the shards containing vectors whose nearest pivot is in ``cells``."""
        starts = self.cell_starts[cells]
        ends = self.cell_starts[cells + 1]
        first = self._shard_at(starts[starts < ends])
        last = self._shard_at(ends[starts < ends] - 1)
        bincount = partial(np.bincount, minlength=self.n_shards + 1)
        return np.flatnonzero(np.cumsum(bincount(first) - bincount(last + 1))).astype(
            np.int32
        )

    def _shard_at(self, positions: np.ndarray) -> np.ndarray:
        return positions * self.n_shards // self.cell_starts[-1]


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index whose ``entries`` have ``id``, ``vector``, ``permutation`` and ``shard``."""

    layout: IndexLayout
    entries: DataFrame


def build_index(
    vectors_df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_pivots: int = 1_024,
    prefix: int = 96,
    pivot_sample_size: int = 4_096,
    shard_rows: int = 8_192,
) -> PermutationIndex:
    """Index all vectors, choosing pivots from a sample of at most ``pivot_sample_size`` rows.

    Rows with a null id are dropped, as are vectors that are null, are all zeros, contain a null or
    non-finite value, or do not have the most common dimensionality. Rows are deduplicated by id,
    keeping the vector that sorts first.
    """
    if not 0 < n_pivots < 2**15:
        raise ValueError(
            f"the number of pivots must be from 1 to 32767, not {n_pivots}"
        )
    valid_df = materialize_to_files(
        _get_valid_vectors(vectors_df, id_column, vector_column), "vectors"
    )
    length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, n_vectors = length_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    if not n_vectors:
        return PermutationIndex(
            IndexLayout(np.empty((0, 0)), 0, np.zeros(1), shard_rows), valid_df
        )
    valid_df = valid_df.filter(F.size("vector") == dimensions)
    sample = _sample_by_hash(valid_df, pivot_sample_size, n_vectors).toArrow()["vector"]
    pivots = choose_pivots(to_matrix(sample, dimensions), n_pivots)
    prefix = min(prefix, len(pivots))

    def compute_permutations(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            find_nearest_pivots(to_matrix(vectors, dimensions), pivots, prefix)
        )

    permutation = F.arrow_udf(compute_permutations, "array<smallint>")("vector")
    entries_df = materialize_to_files(
        valid_df.withColumn("permutation", permutation), "permutations"
    )
    cell = F.col("permutation")[0]
    cell_sizes = dict(entries_df.groupBy(cell).count().collect())
    cell_starts = np.cumsum(
        [0, *(cell_sizes.get(pivot, 0) for pivot in range(len(pivots)))]
    )
    layout = IndexLayout(pivots, prefix, cell_starts, shard_rows)

    # Hash each vector into its cell's offset range to distribute the cell across its shards.
    offsets = F.from_json(F.lit(str(cell_starts.tolist())), "array<bigint>")
    position = offsets[cell] + F.pmod(
        F.xxhash64("id"), offsets[cell + 1] - offsets[cell]
    )
    shard = F.call_function("div", position * layout.n_shards, F.lit(n_vectors)).cast(
        "int"
    )
    return PermutationIndex(layout, entries_df.withColumn("shard", shard))


def search(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    target_recall: float = 0.97,
    audit_sample: int = 256,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    The output has ``query_id``, ``rank``, ``vec_id`` and ``score``. Scores are exact, in double
    precision, and ties go to the smaller id. The vector with the query's own id is excluded. A
    query returns fewer than ``k`` rows only if the index has too few vectors, and no rows if
    :func:`build_index` would have dropped it.

    Up to ``audit_sample`` queries are first run by brute force. The search parameters are then
    tuned to reach ``target_recall`` on that sample.
    """
    layout = index.layout
    valid_queries_df, n_queries = _prepare_queries(
        index, queries_df, id_column, vector_column
    )
    if not n_queries:
        return create_literal_df(queries_df.sparkSession, [], _RANKED_SCHEMA)
    sample_df = _sample_by_hash(valid_queries_df, audit_sample, n_queries)
    n_probes, shortlist = _tune_search_params(
        index, sample_df, min(audit_sample, n_queries), k, target_recall
    )
    logger.info(
        "following %d pivots, and scoring %d vectors per shard", n_probes, shortlist
    )

    def route_to_shards(vectors: pa.Array) -> pa.Array:
        cells = find_nearest_pivots(
            to_matrix(vectors, layout.dimensions), layout.pivots, n_probes
        )
        return pa.array([layout.shards_of(row) for row in cells], pa.list_(pa.int32()))

    shards = F.arrow_udf(route_to_shards, "array<int>")("vector")
    search_fn = partial(_search_shard, k=k, shortlist=shortlist)
    return _rank_top_k(
        _query_shards(
            index, valid_queries_df, n_queries, shards, search_fn, _CANDIDATE_SCHEMA
        ),
        k,
    )


def exact_search(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Run the brute-force equivalent of :func:`search`, scoring every query against every shard."""
    valid_queries_df, n_queries = _prepare_queries(
        index, queries_df, id_column, vector_column
    )
    if not n_queries:
        return create_literal_df(queries_df.sparkSession, [], _RANKED_SCHEMA)
    search_fn = partial(_scan_shard, k=k)
    return _rank_top_k(
        _query_shards(
            index,
            valid_queries_df,
            n_queries,
            _all_shards(index),
            search_fn,
            _CANDIDATE_SCHEMA,
        ),
        k,
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits_df = approx_df.select("query_id", "vec_id", F.lit(True).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    n_hits, n_exact = joined_df.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_exact if n_exact else 1.0


class _Shard:
    """One shard's vectors, loaded into task memory and sorted by id."""

    def __init__(self, layout: IndexLayout, entries: pa.Table):
        entries = entries.sort_by("id")
        self.ids = entries["id"].to_numpy()
        self.permutations = to_matrix(entries["permutation"], layout.prefix)
        self._layout = layout
        self._vectors = to_matrix(entries["vector"], layout.dimensions).astype(
            np.float64
        )
        self._lengths = normalize_vectors(self._vectors)[1]
        self._files = InvertedIndex(self.permutations, len(layout.pivots))

    def pivot_order(self, query: np.ndarray) -> np.ndarray:
        """Return all pivot indices, nearest to the query first."""
        return np.argsort(-(self._layout.pivots @ query))

    def estimates(self, query: np.ndarray) -> np.ndarray:
        """Return scores that approximate the ranking by inner product.

        Footrule distance is a proxy for the angle, so the similarity is scaled by the vector norm.
        """
        footrule = self._files.footrule(self.pivot_order(query)[: self._layout.prefix])
        return (self._files.chance_footrule() + 1 - footrule) * self._lengths

    def best(
        self, candidates: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> dict:
        """Score the candidate rows exactly and return the top ``k``."""
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike matmul, this sums every row in the same order, so identical vectors tie exactly.
        scores = (self._vectors[candidates] * query).sum(axis=1)
        top_indices = _top_k_indices(scores, k)
        return {
            "query_id": np.full(len(top_indices), query_id),
            "vec_id": self.ids[candidates[top_indices]],
            "score": scores[top_indices],
        }


def _search_shard(
    shard: _Shard, query_id: int, query: np.ndarray, k: int, shortlist: int
) -> dict:
    return shard.best(
        _top_k_indices(shard.estimates(query), shortlist), query_id, query, k
    )


def _scan_shard(shard: _Shard, query_id: int, query: np.ndarray, k: int) -> dict:
    return shard.best(np.arange(len(shard.ids)), query_id, query, k)


def _calibrate_shard(shard: _Shard, query_id: int, query: np.ndarray, k: int) -> dict:
    """Return the exact neighbours with the probe count and shortlist size needed to find each."""
    neighbours = _scan_shard(shard, query_id, query, k)
    row_indices = np.searchsorted(shard.ids, neighbours["vec_id"])
    pivot_ranks = np.argsort(shard.pivot_order(query))
    estimates = shard.estimates(query)
    estimated_ranks = [
        np.count_nonzero(estimates[:row] >= estimates[row])
        + np.count_nonzero(estimates[row:] > estimates[row])
        for row in row_indices
    ]
    n_probes = pivot_ranks[shard.permutations[row_indices, 0]] + 1
    return neighbours | {
        "probes": n_probes,
        "shortlist": np.array(estimated_ranks, np.int64) + 1,
    }


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, in index order. Lower indices win ties."""
    if len(values) <= k:
        return np.arange(len(values))
    threshold = np.partition(values, -k)[-k]
    mask = values > threshold
    mask[np.flatnonzero(values == threshold)[: k - mask.sum()]] = True
    return np.flatnonzero(mask)


def _tune_search_params(
    index: PermutationIndex,
    queries_df: DataFrame,
    n_queries: int,
    k: int,
    target_recall: float,
) -> tuple[int, int]:
    """Return the probe count and shortlist size, giving each half of the allowed recall loss."""
    schema = f"{_CANDIDATE_SCHEMA}, probes bigint, shortlist bigint"
    candidates_df = _query_shards(
        index,
        queries_df,
        n_queries,
        _all_shards(index),
        partial(_calibrate_shard, k=k),
        schema,
    )
    quantile = (1 + target_recall) / 2
    params_df = _rank_top_k(candidates_df, k).agg(
        F.percentile("probes", quantile), F.percentile("shortlist", quantile)
    )
    n_probes, shortlist = (
        max(math.ceil(value or 0), k + 1) for value in params_df.first()
    )
    return min(n_probes, len(index.layout.pivots)), shortlist


def _query_shards(
    index: PermutationIndex,
    queries_df: DataFrame,
    n_queries: int,
    shards: Column,
    search_fn: Callable[[_Shard, int, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Run each query against its ``shards``. A task holds one shard and one block of queries."""
    layout = index.layout
    input_dfs = index.entries, queries_df.withColumn("shard", F.explode(shards))
    if n_queries > layout.shard_rows:
        n_blocks = F.ceil(F.count("*") / layout.shard_rows).cast("int").alias("blocks")
        block_counts_df = materialize(input_dfs[1].groupBy("shard").agg(n_blocks))
        entries_df, routed_df = (
            lookup_join(df, block_counts_df, ["shard"], "inner") for df in input_dfs
        )
    else:
        entries_df, routed_df = (df.withColumn("blocks", F.lit(1)) for df in input_dfs)
    replicated_df = entries_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    routed_df = routed_df.withColumn("block", F.pmod(F.hash("id"), "blocks"))

    def search_block(entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(entries) or not len(queries):
            return pa.table({})
        shard = _Shard(layout, entries)
        vectors = to_matrix(queries["vector"], layout.dimensions).astype(np.float64)
        results = list(
            map(partial(search_fn, shard), queries["id"].to_pylist(), vectors)
        )
        return pa.table(
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        )

    cogrouped = replicated_df.groupBy("shard", "block").cogroup(
        routed_df.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_block, schema)


def _get_valid_vectors(
    vectors_df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors_df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return deduplicate(
        df.filter(F.col("id").isNotNull() & is_finite & is_nonzero), ["id"], ["vector"]
    )


def _prepare_queries(
    index: PermutationIndex, queries_df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    valid_df = _get_valid_vectors(queries_df, id_column, vector_column)
    prepared_df = materialize_to_files(
        valid_df.filter(F.size("vector") == index.layout.dimensions), "queries"
    )
    return prepared_df, prepared_df.count()


def _sample_by_hash(df: DataFrame, sample_size: int, n_rows: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by lowest id hash, pre-filtering to limit the shuffle."""
    scaled_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id"), 1) / 2.0**63
    return (
        df.filter(scaled_hash <= (2 * sample_size + 32) / n_rows)
        .orderBy(scaled_hash, "id")
        .limit(sample_size)
    )


def _all_shards(index: PermutationIndex) -> Column:
    return F.sequence(F.lit(0), F.lit(index.layout.n_shards - 1))


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    top_df = top_k(candidates_df, k, [F.desc("score"), "vec_id"], ["query_id"])
    return top_df.select(
        "query_id", F.col("place").alias("rank"), *candidates_df.columns[1:]
    )
