"""Metrics from a session event log. Sessions are keyed by user ID and session ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import (
    exact_sum,
    is_finite,
    rounded_mean,
    rounded_quotient,
)
from tidemill.functions.times import parse_named_month_time
from tidemill.operators.reports import combine_summaries


def count_daily_events(log: DataFrame) -> DataFrame:
    """Count non-null event IDs per day. Missing or unparseable times fall under a null date."""
    by_day = log.groupBy(F.to_date(_parse_event_time()).alias("event_date"))
    return by_day.agg(F.count("event_id").alias("total_events"))


def sessions_per_user(log: DataFrame) -> DataFrame:
    """Count distinct session IDs per user, from either the event log or the sessions table."""
    return log.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("unique_sessions")
    )


def count_events_per_session(log: DataFrame) -> DataFrame:
    """Count events per session, ordered by ascending event count."""
    counts = log.groupBy("user_id", "session_id").agg(F.count("*").alias("event_count"))
    return counts.orderBy("event_count", "user_id", "session_id")


def compute_session_durations(log: DataFrame) -> DataFrame:
    """Return each session's event count, first and last timestamps, and duration in seconds."""
    duration_seconds = F.unix_seconds("last_time") - F.unix_seconds("first_time")
    return (
        log.withColumn("time", _parse_event_time())
        .groupBy("user_id", "session_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .withColumn("duration_seconds", duration_seconds)
    )


def count_users_and_sessions(sessions: DataFrame) -> DataFrame:
    """Return exact distinct counts of user IDs and session IDs, counting null as a value."""
    return sessions.agg(
        F.count_distinct(F.struct("user_id")).alias("unique_users"),
        F.count_distinct(F.struct("session_id")).alias("unique_sessions"),
    )


def compute_purchase_stats(log: DataFrame) -> DataFrame:
    """Return the count, sum and mean of the finite purchase amounts."""
    amount = F.col("amount")
    return log.filter((F.col("event_type") == "purchase") & is_finite(amount)).agg(
        F.count("*").alias("purchase_count"),
        exact_sum(amount).alias("purchase_sum"),
        rounded_mean(amount, 2).alias("purchase_mean"),
    )


def compute_mean_session_duration(sessions: DataFrame) -> DataFrame:
    """Average the non-null session durations. Single-event sessions count as zero seconds."""
    mean = rounded_quotient(F.sum("duration_seconds"), F.count("duration_seconds"), 2)
    return sessions.agg(mean.alias("mean_session_seconds"))


def summarize_sessions(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Combine user and session counts, purchase stats and mean session duration into one row."""
    return combine_summaries(
        count_users_and_sessions(sessions),
        compute_purchase_stats(log),
        compute_mean_session_duration(sessions),
    )


def _parse_event_time() -> Column:
    return parse_named_month_time(F.col("time_text"))
