from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import rows
from tidemill.llm.neighbours import build_index, exact_search, compute_recall, search
from tidemill.llm.permutations import InvertedIndex, choose_pivots
from tidemill.sources.formats import from_rows

SMALL_CONFIG = {"n_pivots": 128, "prefix": 24, "shard_rows": 400}


def table(spark, vectors):
    return from_rows(spark, list(vectors), "vec_id bigint, embedding array<float>")


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 16))
    if kind == "uneven lengths":
        points *= rng.lognormal(size=(len(points), 1))
    elif kind == "a third alike":
        points[::3] = points[0] + 0.01 * points[::3] * (np.arange(1_000) % 2)[:, None]
    return points.astype(np.float32).astype(float)


def brute_force_neighbours(points, k):
    for query_id in range(0, len(points), 20):
        scores = (points * points[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        )


@pytest.mark.parametrize("kind", ["even", "uneven lengths", "a third alike"])
def test_search_exceeds_90_percent_recall_with_exact_scores(spark, kind):
    points = generate_vectors(kind)
    vectors_df = table(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, **SMALL_CONFIG)
    actual = rows(
        search(index, vectors_df.filter("vec_id % 20 = 0"), 10, audit_sample=50)
    )

    expected = list(brute_force_neighbours(points, 10))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) > 0.9 * len(expected)
    assert all(
        score == pytest.approx(points[query_id] @ points[vec_id])
        for query_id, _, vec_id, score in actual
    )
    shard_sizes = [size for _, size in rows(index.entries.groupBy("shard").count())]
    assert (
        sum(shard_sizes) == len(points)
        and max(shard_sizes) < 1.2 * SMALL_CONFIG["shard_rows"]
    )


def test_exact_search_matches_brute_force_and_serves_as_recall_baseline(spark):
    points = generate_vectors("a third alike")[:900]
    vectors_df = table(spark, enumerate(points.tolist()))
    exact_df = exact_search(
        build_index(vectors_df, shard_rows=40), vectors_df.filter("vec_id % 20 = 0"), 4
    )
    assert rows(exact_df) == list(brute_force_neighbours(points, 4))
    assert compute_recall(exact_df.filter("rank > 1"), exact_df) == 0.75


def test_queries_are_routed_only_to_their_pivot_shards(spark):
    index = build_index(
        table(spark, enumerate(generate_vectors("a third alike").tolist())),
        **SMALL_CONFIG,
    )
    cell_shards = rows(index.entries.selectExpr("permutation[0]", "shard").distinct())
    routes = {cell: index.layout.shards_of(np.array([cell])) for cell, _ in cell_shards}
    assert all(shard in routes[cell] for cell, shard in cell_shards)
    assert np.median([len(shards) for shards in routes.values()]) == 1


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(30)[:8] for _ in range(200)], np.int16)
    ranks = np.full((200, 30), 8)
    np.put_along_axis(ranks, prefixes, np.arange(8), axis=1)
    index = InvertedIndex(prefixes, 30)
    assert (
        index.footrule(prefixes[0]).tolist()
        == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
    )
    assert index.footrule(prefixes[0]).mean() == pytest.approx(
        index.chance_footrule(), rel=0.05
    )


def test_choose_pivots_deduplicates_vectors_by_direction():
    assert len(choose_pivots(np.array([[1.0, 0], [2, 0], [1, 0], [0, 1]]), 4)) == 2


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (2, [2, 5]),
        (1, [2, 5]),
        (1, [2, 5]),
        (1, [9, 9]),
        (3, [-1, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [1, 1, 1]]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9, 9])])
    )
    actual = rows(search(build_index(vectors_df), vectors_df))
    assert actual[:3] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert [row[0] for row in actual] == sorted([0, 1, 2, 3] * 3)


@pytest.mark.parametrize("vectors", [[], [(0, [1, 2])]])
def test_search_returns_no_rows_without_other_vectors(spark, vectors):
    result_df = search(build_index(table(spark, vectors)), table(spark, [(0, [1, 2])]))
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"] and not rows(
        result_df
    )
