"""Test that the sliced window operators match Spark's native window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import rows
from tidemill.operators import ordered
from tidemill.operators.skew import HOT_KEY_SETTING
from tidemill.session import session_settings
from tidemill.sources.formats import from_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPINGS = pytest.mark.parametrize("groups", [["key"], []], ids=["grouped", "whole"])
SLICINGS = pytest.mark.parametrize("natural", [True, False], ids=["blocks", "ranges"])
HOT_KEY_THRESHOLDS = pytest.mark.parametrize(
    "hot_rows", ["0", "200"], ids=["all hot", "one hot"]
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key, a null key, long runs of nulls and many tied values."""
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            position,
            (
                None
                if position // 25 % 3 == 0
                else rng.choice([5] * 8 + list(range(-4, 9)))
            ),
        )
        for position in range(-100, 400)
    ]
    rng.shuffle(data)
    return from_rows(spark, data, "key string, position bigint, value bigint")


def get_slice_column(use_blocks):
    return F.floor(F.col("position") / 10) if use_blocks else None


@GROUPINGS
@HOT_KEY_THRESHOLDS
def test_with_previous_matches_native_lag(spark, skewed, groups, hot_rows):
    with session_settings(spark, {HOT_KEY_SETTING: hot_rows}):
        result_df = ordered.with_previous(skewed, "out", "value", ["position"], groups)
    window = Window.partitionBy(*groups).orderBy("position")
    assert rows(result_df) == rows(
        skewed.withColumn("out", F.lag("value").over(window))
    )


@GROUPINGS
@SLICINGS
@pytest.mark.parametrize("how", ["sum", "min", "max"])
def test_with_running_aggregate_matches_native_window(skewed, groups, natural, how):
    value = F.col("value")
    result_df = ordered.with_running_aggregate(
        skewed, "out", how, value, ["position"], groups, get_slice_column(natural)
    )
    window = Window.partitionBy(*groups).orderBy("position")
    assert rows(result_df) == rows(
        skewed.withColumn("out", getattr(F, how)(value).over(window))
    )


@GROUPINGS
@HOT_KEY_THRESHOLDS
def test_rank_by_with_ties_across_slices(spark, skewed, groups, hot_rows):
    with session_settings(spark, {HOT_KEY_SETTING: hot_rows}):
        result_df = ordered.rank_by(skewed, "out", "value", "position", groups)
    window = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("value"))
    assert rows(result_df) == rows(skewed.withColumn("out", F.rank().over(window)))


def test_rank_by_distributes_tied_rows_across_partitions(spark):
    ranked_df = ordered.rank_by(
        spark.range(8_000).withColumn("v", F.lit(1)), "rank", "v", "id"
    )
    partition_counts = rows(
        ranked_df.groupBy("rank", F.spark_partition_id()).count(), "rank", "count"
    )
    assert {rank for rank, _ in partition_counts} == {1}
    assert max(count for _, count in partition_counts) < 4_000


def test_lag_delta_avoids_floating_point_error(spark):
    df = from_rows(spark, [["k", 1, 0.1], ["k", 2, 0.3]], "key string, n int, x double")
    result_df = ordered.lag_delta(df, "x", ["n"], ["key"])
    assert rows(result_df, "n", "previous", "change") == [
        (1, None, None),
        (2, 0.1, 0.2),
    ]
