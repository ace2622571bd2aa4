"""Daily user, point and action metrics, stored as exact, mergeable aggregation states.

Distinct counts are not additive, so states track users in bitmaps: one row per day, event type
and block of 64 consecutive user IDs, with one bit per ID. This supports any 64-bit ID, needs at
most one row per user in each group, and allows map-side merging with a bitwise OR.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_KEYS = ("event_date", "event_type")


def build_rollup_state(events: DataFrame) -> DataFrame:
    """Aggregate a batch of events into mergeable rollup states."""
    bit_position = F.col("user_id").bitwiseAND(63).cast("int")
    user_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    return events.groupBy(
        F.to_date("event_time").alias("event_date"),
        "event_type",
        F.shiftright("user_id", 6).alias("user_block"),
    ).agg(
        F.bit_or(user_bit).alias("user_bits"),
        F.sum("points_spent").alias("points"),
        F.count("*").alias("actions"),
    )


def merge_states(states: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Merge partial states into one row per grouping key and user block."""
    return states.groupBy(*by, "user_block").agg(
        F.bit_or("user_bits").alias("user_bits"),
        F.sum("points").alias("points"),
        F.sum("actions").alias("actions"),
    )


def finalize_rollup(states: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Compute exact ``unique_users``, ``total_spent`` and ``total_actions`` from rollup states."""
    return (
        merge_states(states, by)
        .groupBy(*by)
        .agg(
            F.sum(F.bit_count("user_bits")).alias("unique_users"),
            F.sum("points").alias("total_spent"),
            F.sum("actions").alias("total_actions"),
        )
    )


def compute_monthly_rollup(states: DataFrame) -> DataFrame:
    """Compute metrics per ``month_start`` and event type, using only the daily states."""
    states_with_month = states.withColumn("month_start", F.trunc("event_date", "month"))
    return finalize_rollup(states_with_month, ("month_start", "event_type"))
