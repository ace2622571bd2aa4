"""Named queries over the session log and device activity records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import load
from tidemill.sources.formats import write_avro
from tidemill.sources.tables import read_table
from tidemill.workloads.activity import devices, jobs, sessions


def session_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize users, purchases and mean session duration from an Avro copy of the log."""
    folder = new_work_folder(spark, "session-report")
    write_avro(load(spark, data_dir, "activity_log"), f"{folder}/log")
    jobs.report_sessions(spark, f"{folder}/log", folder)
    return read_table(spark, f"{folder}/summary")


def session_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged events per day, ordered by date."""
    return sessions.count_daily_events(load(spark, data_dir, "activity_log")).orderBy(
        "event_date"
    )


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per user, ordered by user ID."""
    return sessions.sessions_per_user(load(spark, data_dir, "activity_log")).orderBy(
        "user_id"
    )


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per session, ordered by ascending event count."""
    return sessions.count_events_per_session(load(spark, data_dir, "activity_log"))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's event count, first and last timestamps, and duration."""
    return sessions.compute_session_durations(load(spark, data_dir, "activity_log"))


def device_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session count across devices and visited pages, most sessions first."""
    folder = new_work_folder(spark, "device-report")
    jobs.report_devices(load(spark, data_dir, "device_activity"), folder)
    return read_table(spark, f"{folder}/users").orderBy(
        F.desc("total_sessions_all_time")
    )


def device_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and mobile session counts for each usage record."""
    return devices.count_device_sessions(load(spark, data_dir, "device_activity"))


def device_high_rated_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage records rated above 3.5 with their session counts, highest rating first."""
    return devices.get_high_rated_activity(load(spark, data_dir, "device_activity"))
