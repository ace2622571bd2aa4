"""All log lines in these tests, valid and malformed, are synthetic."""

from tests.support import rows, write_text_files
from tidemill.workloads.logs import jobs


def test_sensor_job_stores_rejected_lines_and_reports_threshold_breaches(
    spark, table, tmp_path
):
    lines = [
        "t1|N1|26.5|10.5|ERROR|F1",
        "t2|N1|NULL|11|OK|NULL",
        "t3|N2|hot|1|OK|NULL",
        "t4|N2",
    ]
    jobs.report_sensor_logs(
        spark, write_text_files(tmp_path / "in", {"a.txt": lines}), str(tmp_path)
    )
    assert rows(table("rejects").read()) == [
        ("a.txt", lines[2], "bad_number"),
        ("a.txt", lines[3], "short_line"),
    ]
    assert rows(table("breaches").read()) == [("a.txt", "t1", "N1", 26.5, 10.5)]
    assert rows(table("reports").read()) == [
        ("breach_count", "all", 1.0),
        ("error_code_count", "F1", 1.0),
        ("mean_temperature", "all", 26.5),
        ("sensor_errors", "N1", 1.0),
        ("status_count", "ERROR", 1.0),
        ("status_count", "OK", 1.0),
    ]


def test_access_log_job_stores_rejected_lines(spark, table, tmp_path):
    request = '192.0.2.1 - - [10/Jun/2025:12:00:01 +0000] "GET /a?b HTTP/1.1"'
    lines = [f"{request} 200 10", f"{request} 304 -", f"{request} 200"]
    jobs.report_access_logs(
        spark, write_text_files(tmp_path / "in", {"a.log": lines}), str(tmp_path)
    )
    assert rows(table("rejects").read()) == [("a.log", lines[2], "short_line")]
    assert rows(
        table("reports").read().filter("report = 'summary'"), "label", "amount"
    ) == [
        ("mean_size", 5.0),
        ("requests", 2.0),
        ("success_percent", 50.0),
        ("unique_ips", 1.0),
    ]


def test_breach_thresholds_are_configurable(spark, table, tmp_path):
    folder = write_text_files(
        tmp_path / "in", {"a.txt": ["t1|N1|3|2|OK|NULL", "t2|N1|2|3|OK|NULL"]}
    )
    jobs.report_sensor_logs(
        spark, folder, str(tmp_path), pressure_limit=1, temperature_limit=2
    )
    assert rows(table("breaches").read(), "time_text") == [("t1",)]
    assert ("breach_count", "all", 1.0) in rows(table("reports").read())
