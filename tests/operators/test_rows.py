from math import nan

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tidemill.operators.rows import (
    deduplicate,
    drop_incomplete,
    least_per_key,
    sample_rows,
    top_k,
)
from tidemill.plans.inspection import summarize_plan
from tidemill.sources.formats import from_rows


@pytest.fixture
def scores(spark):
    data = [["a", 1.0], ["a", 3.0], ["a", 2.0], [None, 5.0], [None, 4.0], ["b", None]]
    return from_rows(spark, data, "key string, score double")


def test_top_k_overall_and_per_group(scores):
    order_by = [F.desc("score")]
    assert rows(top_k(scores, 2, order_by)) == [(1, None, 5.0), (2, None, 4.0)]
    top_per_key_df = top_k(scores, 2, order_by, ["key"]).filter("key IS NOT NULL")
    assert rows(top_per_key_df) == [(1, "a", 3.0), (1, "b", None), (2, "a", 2.0)]


def test_deduplicate_treats_null_keys_as_equal(scores):
    assert rows(deduplicate(scores, ["key"], ["score"])) == [
        ("a", 1.0),
        ("b", None),
        (None, 4.0),
    ]


def test_window_group_limit_is_applied_before_shuffle(scores):
    for df in (
        deduplicate(scores, ["key"], ["score"]),
        top_k(scores, 2, ["score"], ["key"]),
    ):
        operators = summarize_plan(df).operators
        assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_least_per_key_finds_min_string_without_sorting_input(spark):
    df = from_rows(
        spark, [[1, "b"], [1, "a"], [1, "b"], [2, None], [None, "c"]], "k int, v string"
    )
    result_df = least_per_key(df, ["k"], "v")
    operators = summarize_plan(result_df).operators
    assert operators.index("Exchange") < operators.index("Sort")
    assert rows(result_df) == [(1, "a")]


def test_drop_incomplete_drops_rows_with_nan_or_null(spark):
    df = from_rows(
        spark, [["NaN", 1.0], ["a", nan], [None, 1.0]], "name string, score double"
    )
    assert rows(drop_incomplete(df, df.columns)) == [("NaN", 1.0)]


def test_sampling_by_key_keeps_complete_groups_regardless_of_partitioning(spark):
    df = spark.range(4_000).select(F.floor(F.col("id") / 2).alias("key"))
    sample = rows(sample_rows(df, 0.1, key="key"))
    assert sample == rows(sample_rows(df.repartition(3), 0.1, key="key"))
    assert sample != rows(sample_rows(df, 0.1, seed=1, key="key"))
    assert sample[::2] == sample[1::2] and 300 < len(sample) < 500
