from datetime import timedelta
from math import nan

from tests.support import NOW, rows
from tidemill.operators import profiling
from tidemill.sources.formats import from_rows


def test_profile_nulls_counts_nan_and_null_separately(spark):
    df = from_rows(
        spark, [[nan, "NaN"], [None, None], [nan, ""]], "`a.b` double, text string"
    )
    assert rows(profiling.null_profile(df)) == [("a.b", 1, 2), ("text", 1, None)]


def test_summary_stats_handles_zero_or_one_valid_value(spark):
    df = from_rows(spark, [[4, nan], [None, None]], "one int, none double")
    assert rows(profiling.summary_stats(df, df.columns)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 4.0, None, *[4.0] * 5),
    ]


def test_daily_volume_change_zero_fills_missing_days(spark):
    timestamps = [[NOW + timedelta(days=days)] for days in (0, 0, 3, 4)] + [[None]]
    volume_df = profiling.daily_volume_change(
        from_rows(spark, timestamps, "time timestamp"), "time"
    )
    expected = [(2, None, None), (0, 2, -2), (0, 0, 0), (1, 0, 1), (1, 1, 0)]
    assert [row[1:] for row in rows(volume_df)] == expected
