"""Cohort retention metrics. A user's cohort is the date of their first event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.numbers import rounded_quotient
from tidemill.operators.joins import join_within_days


def compute_cohort_retention(
    events: DataFrame, first_day: int = 1, last_day: int = 7
) -> DataFrame:
    """Compute each cohort's size and retention ``first_day`` to ``last_day`` days after its start."""
    # Deduplicating by day limits window skew: each user has at most one row per calendar day.
    cohort_date = F.min("event_date").over(Window.partitionBy("user_id"))
    in_retention_window = F.datediff("event_date", "cohort_date").between(
        first_day, last_day
    )
    cohort_size = F.count("*")
    retained_count = F.count_if("returned")
    retention_percent = rounded_quotient(
        retained_count * 100, cohort_size, 2, half_even=True
    )
    return (
        _get_active_days(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy("user_id", "cohort_date")
        .agg(F.bool_or(in_retention_window).alias("returned"))
        .groupBy("cohort_date")
        .agg(
            cohort_size.alias("total_users_day_0"),
            retained_count.alias(f"returned_in_{last_day}_days"),
            retention_percent.alias(f"retention_{last_day}d_percent"),
        )
    )


def count_returning_users_by_day(
    events: DataFrame, first_day: int = 1, last_day: int = 7
) -> DataFrame:
    """Count active users by cohort and days since the cohort date (``days_after``)."""
    active_days = _get_active_days(events)
    cohorts = events.groupBy("user_id").agg(
        F.to_date(F.min("event_time")).alias("cohort_date")
    )
    return (
        join_within_days(
            cohorts,
            active_days,
            "user_id",
            "cohort_date",
            "event_date",
            first_day,
            last_day,
        )
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("days_after")
        )
        .agg(F.count("*").alias("active_users"))
    )


def _get_active_days(events: DataFrame) -> DataFrame:
    return events.select(
        "user_id", F.to_date("event_time").alias("event_date")
    ).distinct()
