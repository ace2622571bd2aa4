"""Metrics from daily usage records, which hold session counts per device."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import is_above

# Device types included in session totals; other keys in sessions_by_device are ignored.
DEVICES = ("mobile", "desktop", "tablet")


def count_device_sessions(
    activity: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return the total and mobile session counts for each record."""
    return activity.select(
        "user_id",
        "activity_date",
        "usability_rating",
        _sum_device_sessions(devices).alias("total_sessions_count"),
        _sum_device_sessions(["mobile"]).alias("mobile_sessions"),
    )


def get_high_rated_activity(activity: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Apply :func:`count_device_sessions` to records rated above the threshold, highest first."""
    high_rated = activity.filter(is_above(F.col("usability_rating"), threshold))
    return count_device_sessions(high_rated).orderBy(F.desc("usability_rating"))


def compute_user_totals(
    activity: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return each user's all-time session count and sorted distinct pages.

    Visits are pre-aggregated by user and page before a user's rows are shuffled to a single task.
    """
    visits = activity.select(
        "user_id",
        _sum_device_sessions(devices).alias("sessions"),
        F.posexplode_outer("visited_pages").alias("position", "page"),
    )
    deduplicated_sessions = F.when(F.col("position") > 0, 0).otherwise(
        F.col("sessions")
    )
    return (
        visits.groupBy("user_id", "page")
        .agg(F.sum(deduplicated_sessions).alias("sessions"))
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("total_sessions_all_time"),
            F.sort_array(F.collect_list("page")).alias("unique_pages"),
        )
    )


def _sum_device_sessions(devices: Sequence[str]) -> Column:
    counts = (
        F.coalesce(F.col("sessions_by_device")[device], F.lit(0)) for device in devices
    )
    return sum(counts, F.lit(0))
