from datetime import date, datetime, timedelta, timezone

from tests.support import NOW, evaluate, ordered_rows
from tidemill.functions import times


def test_parse_iso_time(spark):
    expected = {
        "2025-06-17T12:00:00.0000019": NOW + timedelta(microseconds=1),
        "2025-06-17T15:00:00+03:00": NOW,
        "2025-06-17T11:30-0030": NOW,
        "2025-06-17T12:00Z": NOW,
        "2025-06-17": datetime(2025, 6, 17),
    }
    expected |= dict.fromkeys(
        ["2025", "12:00", "now", "2025-02-30T00:00:00", "2025-6-1T0:0:0"]
    )
    assert evaluate(spark, times.parse_iso_time, expected) == expected


def test_parse_date_requires_zero_padding_unless_disabled(spark):
    date_strings = [
        "2024-02-29",
        "2024-2-9",
        "2023-02-29",
        "0000-01-01",
        "2024-02-29T00:00",
    ]
    strict = evaluate(spark, times.parse_date, date_strings)
    lenient = evaluate(
        spark, lambda text: times.parse_date(text, padded=False), date_strings
    )
    assert list(strict.values()) == [date(2024, 2, 29), None, None, None, None]
    assert list(lenient.values()) == [
        date(2024, 2, 29),
        date(2024, 2, 9),
        None,
        None,
        None,
    ]


def test_epoch_seconds_round_trip_through_double_preserves_microseconds(spark):
    timestamps = [NOW + timedelta(microseconds=n * 7_919) for n in range(500)]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 999_999))

    def round_trip(timestamp):
        return times.from_epoch_seconds(
            times.to_epoch_seconds(timestamp).cast("double")
        )

    assert (
        list(evaluate(spark, round_trip, timestamps, "timestamp").values())
        == timestamps
    )


def test_out_of_range_epoch_seconds_return_null(spark):
    expected = dict.fromkeys([3e11, -1e11, 1e300])
    assert evaluate(spark, times.from_epoch_seconds, expected, "double") == expected


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    expected = {
        NOW: NOW,
        NOW + timedelta(seconds=9.999999): NOW,
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 59, 50),
    }
    assert (
        evaluate(spark, lambda t: times.floor_time(t, 10), expected, "timestamp")
        == expected
    )


def test_timestamp_literal_treats_naive_datetime_as_utc(spark):
    helsinki_time = datetime(2025, 6, 17, 15, tzinfo=timezone(timedelta(hours=3)))
    df = spark.range(1).select(
        times.timestamp_literal(NOW).alias("a"),
        times.timestamp_literal(helsinki_time).alias("b"),
    )
    assert ordered_rows(df) == [(NOW, NOW)]
