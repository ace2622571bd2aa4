"""TTL-based row expiry, inactive user detection and archival reports."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import timestamp_literal
from tidemill.operators.ordered import with_row_number


def expire_rows(
    df: DataFrame, time_column: str, ttl_days: int, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into retained (under ``ttl_days`` old) and expired. Dates are read as midnight."""
    timestamp = F.col(time_column).cast("timestamp")
    cutoff = _days_before(as_of, ttl_days)
    return df.filter((timestamp > cutoff) | F.col(time_column).isNull()), df.filter(
        timestamp <= cutoff
    )


def summarize_user_activity(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each user's ``last_event`` and the ``registration_date`` from their earliest event."""
    registration_date = F.col("user_info.registration_date")
    sort_key = F.struct(
        "event_time",
        "event_id",
        registration_date.isNull(),
        registration_date.alias("date"),
    )
    return events.groupBy("user_id").agg(
        F.min(sort_key)["date"].alias("registration_date"),
        F.max("event_time").alias("last_event"),
        *extra_aggs,
    )


def find_inactive_users(
    events: DataFrame, as_of: datetime, registered_days: int = 30, idle_days: int = 14
) -> DataFrame:
    """Return users registered over ``registered_days`` ago and inactive for over ``idle_days``."""
    return summarize_user_activity(events).filter(
        (F.col("registration_date") < _days_before(as_of, registered_days))
        & (F.col("last_event") < _days_before(as_of, idle_days))
    )


def build_archive_report(
    users: DataFrame, report_date: date, page_size: int = 1_000
) -> DataFrame:
    """Paginate already deduplicated users into ascending ``archived_user_ids`` arrays.

    Each page includes the ``date``, a 1-based ``page_no``, and the report's total ``page_count``
    and ``archived_users_count``. Empty input produces a single empty page.
    """
    numbered_users = with_row_number(users.select("user_id"), "position", ["user_id"])
    user_count = users.count()
    # A placeholder row with no user ID ensures that the first page always exists.
    placeholder_df = users.sparkSession.range(1, 2, numPartitions=1).toDF("position")
    return (
        numbered_users.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(F.ceil(F.col("position") / page_size).cast("int").alias("page_no"))
        .agg(F.sort_array(F.collect_list("user_id")).alias("archived_user_ids"))
        .select(
            F.lit(report_date.isoformat()).alias("date"),
            "page_no",
            F.lit(max(math.ceil(user_count / page_size), 1)).alias("page_count"),
            F.lit(user_count).cast("bigint").alias("archived_users_count"),
            "archived_user_ids",
        )
    )


def _days_before(as_of: datetime, days: int) -> Column:
    return timestamp_literal(as_of - timedelta(days=days))
