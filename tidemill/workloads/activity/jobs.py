"""Reporting jobs for the session log and device activity records."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.formats import read_avro
from tidemill.sources.tables import write_table, write_tables
from tidemill.workloads.activity import devices, sessions


def report_sessions(spark: SparkSession, log_path: str, output_dir: str) -> None:
    """Report user, purchase and session metrics from an Avro activity log.

    Writes the tables sessions, events_per_day, sessions_per_user and summary. The log's time column
    may be named time_text or timestamp.
    """
    log = read_avro(spark, log_path).withColumnRenamed("timestamp", "time_text")
    sessions_df = write_table(
        sessions.compute_session_durations(log), f"{output_dir}/sessions"
    )
    write_tables(
        output_dir,
        {
            "events_per_day": sessions.count_daily_events(log),
            "sessions_per_user": sessions.sessions_per_user(sessions_df),
            "summary": sessions.summarize_sessions(log, sessions_df),
        },
    )


def report_devices(
    activity: DataFrame, output_dir: str, min_rating: float = 3.5
) -> None:
    """Report session counts per record and per user, visited pages, and high-rated records.

    Writes the tables records, high_rated and users.
    """
    write_tables(
        output_dir,
        {
            "records": devices.count_device_sessions(activity),
            "high_rated": devices.get_high_rated_activity(activity, min_rating),
            "users": devices.compute_user_totals(activity),
        },
    )
