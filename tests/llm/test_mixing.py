from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, evaluate, ordered_rows, rows
from tidemill.llm import mixing
from tidemill.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tidemill.plans.workspace import materialize_to_files
from tidemill.session import session_settings
from tidemill.sources.formats import from_rows

SOURCES = ["big"] * 6 + ["mid"] * 3 + ["rare", None, "unnamed"]
DOCUMENTS = [(n, SOURCES[n % 12], "w " * (1 + n % 19)) for n in range(2_400)]
WEIGHTS = {"big": 1, "mid": 1, "rare": 5, None: 0.1, "absent": 3}
SMALL_CONFIG = {"block_size": 100, "shard_blocks": 20}


def table(spark, values):
    return from_rows(spark, values, "doc_id bigint, source string, text string")


@pytest.fixture(scope="module")
def mix(spark):
    result = mixing.mix_sources(table(spark, DOCUMENTS), WEIGHTS, **SMALL_CONFIG)
    assert not uses_python_workers(result.rows)
    return rows(result.rows), {source: stats for source, *stats in rows(result.targets)}


def test_allocate_by_weight_redistributes_excess_from_capped_sources():
    weights = {"a": 6, "b": 3, "c": 1, "d": 0}
    limits = {"a": 10, "b": 50, "c": 500, "d": 9}
    assert mixing.allocate_by_weight(Fraction(100), weights, limits) == {
        "a": 10,
        "b": 50,
        "c": 40,
        "d": 0,
    }
    assert mixing.allocate_by_weight(Fraction(9_999), weights, limits) == limits | {
        "d": 0
    }


def test_each_source_is_within_half_a_document_of_target(mix):
    mixed_rows, targets = mix
    assert sum(target for _, target in targets.values()) == pytest.approx(
        sum(len(text.split()) for _, source, text in DOCUMENTS if source != "unnamed")
    )
    assert targets["rare"][1] == 2 * targets["rare"][0] and targets["absent"] == [0, 0]
    sample_counts = Counter(row[0] for row in mixed_rows)
    for name in dict.fromkeys(SOURCES):
        doc_stats = [
            (sample_counts[doc_id], len(text.split()))
            for doc_id, source, text in DOCUMENTS
            if source == name
        ]
        assert (
            abs(
                sum(count * n_words for count, n_words in doc_stats)
                - targets.get(name, [0, 0])[1]
            )
            <= 9.5
        )
        assert max(doc_stats)[0] - min(doc_stats)[0] <= 1 and max(doc_stats)[0] <= 2


def test_shards_are_balanced_and_shuffled(mix):
    shards = [
        [row for row in mix[0] if row[4] == shard]
        for shard in {row[4] for row in mix[0]}
    ]
    assert len(shards) > 8 and max(map(len, shards)) < 1.5 * min(map(len, shards))
    for shard in shards:
        sorted_rows = sorted(shard, key=lambda row: row[5])
        assert [row[5] for row in sorted_rows] == list(range(len(shard)))
        assert len({row[1] for row in sorted_rows[:30]}) > 1


def test_shuffled_order_is_preserved_after_dropping_sort_columns(spark):
    mixed_df = mixing.mix_sources(table(spark, DOCUMENTS), WEIGHTS).rows
    ids_by_position = [(doc_id,) for _, doc_id in rows(mixed_df, "position", "doc_id")]
    assert (
        ordered_rows(materialize_to_files(mixed_df.select("doc_id"), "mix"))
        == ids_by_position
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    with session_settings(spark, LARGE_DATA_CONF):
        docs = table(spark, DOCUMENTS[::-1]).repartition(5)
        assert rows(mixing.mix_sources(docs, WEIGHTS, **SMALL_CONFIG).rows) == mix[0]
    assert (
        rows(mixing.mix_sources(docs, WEIGHTS, seed=1, **SMALL_CONFIG).rows) != mix[0]
    )


def test_blocks_are_assigned_exactly_once_to_balanced_shards(spark):
    quotas = {0: 9_000, 1: 2_999, 2: 1, 3: 0}
    assignments = rows(assign_blocks_to_shards(spark, quotas, 299, seed=0))
    expected_blocks = [
        (source, block_index)
        for source, quota in quotas.items()
        for block_index in range(quota)
    ]
    assert [row[:2] for row in assignments] == expected_blocks
    shard_sizes = Counter(shard for _, _, shard in assignments)
    assert sorted(shard_sizes) == list(range(299)) and set(shard_sizes.values()) == {
        40,
        41,
    }
    first_source_counts = np.bincount(
        [shard for source, _, shard in assignments if source == 0]
    )
    assert first_source_counts.var() == pytest.approx(40 * 0.75 * 0.25, rel=0.25)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(count, *params):
        sample_col = sample_hypergeometric(
            *(F.lit(n).cast("bigint") for n in params), F.col("id")
        )
        return np.array(rows(spark.range(count).select(sample_col))).ravel()

    expected_pmf = [comb(7, k) * comb(5, 8 - k) / comb(12, 8) for k in range(8)]
    assert np.bincount(draw_samples(20_000, 7, 12, 8)) / 20_000 == pytest.approx(
        expected_pmf, abs=0.01
    )
    large_population_samples = draw_samples(100, 10**8, 4 * 10**8, 2 * 10**8)
    assert abs(
        large_population_samples.mean() - 5 * 10**7
    ) < 1_500 and large_population_samples.std() == pytest.approx(4_330, rel=0.25)


def test_edge_case_rows_are_sampled_like_regular_rows(spark):
    edge_cases = [(1, "a", "x y")] * 2 + [
        (None, "a", "w " * 300_000),
        (2, "a", None),
        (3, "b", ""),
    ]
    docs = with_conflicting_columns(table(spark, edge_cases), "shard", "name", "origin")
    mixed_df = mixing.mix_sources(docs, {"a": 1, "b": 1}, scale=2).rows
    assert rows(mixed_df, "epoch", "doc_id") == [
        (epoch, doc_id) for epoch in (0, 1) for doc_id in (1, 1, 2, None)
    ]
    assert_conflicting_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert not rows(mixing.mix_sources(table(spark, []), {}).rows)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    expected = {None: 0, " \t": 0, "a\x0bb\x0cc\rd\ne": 5, "a b\x1cc\x85d": 1}
    assert evaluate(spark, mixing.word_count, expected) == expected


def test_list_sources_sorts_by_code_point_and_enforces_limit(spark, monkeypatch):
    docs = table(spark, [(0, source, "") for source in (None, "é", "a", "Z", "")])
    assert mixing.list_sources(docs) == ["", "Z", "a", "é", None]
    monkeypatch.setattr(mixing, "MOST_SOURCES", 4)
    with pytest.raises(ValueError, match="4 sources at most"):
        mixing.list_sources(docs)
