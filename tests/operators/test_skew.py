import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordered import with_row_number
from tidemill.operators.skew import HOT_KEY_SETTING, build_hot_key_marker
from tidemill.session import session_settings
from tidemill.sources.formats import from_rows


def test_marks_only_keys_above_threshold_as_hot_including_null(spark):
    df = from_rows(spark, [[1]] * 3 + [[2]] * 2 + [[None]] * 3, "key int")
    assert build_hot_key_marker(df, ["key"]) is None
    with session_settings(spark, {HOT_KEY_SETTING: "2"}):
        mark_hot_keys = build_hot_key_marker(df, ["key"])
    assert rows(mark_hot_keys(df).filter("_hot").distinct(), "key") == [(1,), (None,)]
    assert rows(mark_hot_keys(spark.range(4).toDF("key")).filter("_hot"), "key") == [
        (1,)
    ]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_skew_handling_supports_thousands_of_hot_keys(spark, threshold):
    # Keys below 2,500 have three rows each; the rest have two.
    df = spark.range(8_500).withColumn("key", F.col("id") % 3_000)
    conf = {HOT_KEY_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": threshold}
    with session_settings(spark, conf):
        marked_df = build_hot_key_marker(df, ["key"])(df)
        assert rows(marked_df) == [
            (n, n % 3_000, n % 3_000 < 2_500) for n in range(8_500)
        ]
        lookup_df = spark.range(3_000).select(F.col("id").alias("key"), -F.col("id"))
        numbered_df = with_row_number(
            lookup_join(df, lookup_df, ["key"]), "place", ["id"], ["key"]
        )
        expected = [(n, n % 3_000, -(n % 3_000), n // 3_000 + 1) for n in range(8_500)]
        assert rows(numbered_df) == expected
