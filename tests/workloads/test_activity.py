from datetime import date

from tests.support import rows
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import from_rows, write_avro
from tidemill.workloads.activity import jobs


def test_report_sessions_writes_all_tables_from_avro_log(spark, table, tmp_path):
    events = [
        ("e1", 1, "s", "05-Jun-2025 23:59", "search", None),
        ("e2", 1, "s", "06-Jun-2025 00:01", "purchase", 2.5),
        ("e3", 1, "t", "some time", "purchase", 0.01),
    ]
    log_df = from_rows(
        spark, events, SCHEMAS["activity_log"].replace("time_text", "timestamp")
    )
    write_avro(log_df, str(tmp_path / "log"))
    jobs.report_sessions(spark, str(tmp_path / "log"), str(tmp_path))
    assert rows(table("summary").read()) == [(1, 2, 2, 2.51, 1.26, 120.0)]
    sessions = rows(table("sessions").read(), "event_count", "duration_seconds")
    assert sessions == [(1, None), (2, 120)]
    assert rows(table("sessions_per_user").read()) == [(1, 2)]
    expected_daily_counts = [(date(2025, 6, 5), 1), (date(2025, 6, 6), 1), (None, 1)]
    assert rows(table("events_per_day").read()) == expected_daily_counts


def test_report_devices_writes_record_and_user_tables(spark, table, tmp_path):
    records = [
        (1, None, [("mobile", 2), ("tablet", 1), ("tv", 9)], ["/b", "/a"], 4.0),
        (1, None, None, ["/a"], 4.5),
    ]
    jobs.report_devices(
        from_rows(spark, records, SCHEMAS["device_activity"]), str(tmp_path), 4.0
    )
    assert rows(table("records").read()) == [(1, None, 4.0, 3, 2), (1, None, 4.5, 0, 0)]
    assert rows(table("high_rated").read()) == [(1, None, 4.5, 0, 0)]
    assert rows(table("users").read()) == [(1, 3, ["/a", "/b"])]
