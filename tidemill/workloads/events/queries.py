"""Named queries over the user events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import exact_sum
from tidemill.functions.times import timestamp_literal
from tidemill.operators.profiling import daily_volume_change, duplicate_keys
from tidemill.operators.reports import union_with_label
from tidemill.plans.concurrent import run_concurrently
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import AS_OF, SECOND_LOAD_FROM, load, get_table_path
from tidemill.sources.tables import StoredTable, write_table
from tidemill.workloads.events import jobs
from tidemill.workloads.events.lifecycle import (
    find_inactive_users,
    summarize_user_activity,
)
from tidemill.workloads.events.retention import (
    compute_cohort_retention,
    count_returning_users_by_day,
)
from tidemill.workloads.events.rollup import (
    DAILY_KEYS,
    compute_monthly_rollup,
    finalize_rollup,
    build_rollup_state,
)


def events_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct users, points and actions by day and event type."""
    return finalize_rollup(
        build_rollup_state(load(spark, data_dir, "user_events"))
    ).orderBy(*DAILY_KEYS)


def events_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics from the states written by the streaming rollup job."""
    work_dir = new_work_folder(spark, "rollup")
    states = StoredTable(spark, f"{work_dir}/states")
    jobs.maintain_rollup(
        get_table_path(data_dir, "user_events"), states, f"{work_dir}/checkpoint"
    )
    return finalize_rollup(states.read())


def events_rollup_merge_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly metrics by merging stored daily states."""
    states = build_rollup_state(load(spark, data_dir, "user_events"))
    return compute_monthly_rollup(
        write_table(states, new_work_folder(spark, "daily-states"))
    )


def events_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention within seven days for each daily cohort."""
    return compute_cohort_retention(load(spark, data_dir, "user_events"))


def events_returns_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily cohort's active users on each of the next seven days."""
    return count_returning_users_by_day(load(spark, data_dir, "user_events"))


def events_daily_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in event count."""
    return daily_volume_change(load(spark, data_dir, "user_events"), "event_time")


def events_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs."""
    return duplicate_keys(load(spark, data_dir, "user_events"), ["event_id"])


def events_monthly_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each monthly partition of the dashboard table after an overwrite and an append."""
    events = load(spark, data_dir, "user_events")
    table = StoredTable(spark, new_work_folder(spark, "events-by-month"))
    is_initial_load = F.col("inserted_at") < timestamp_literal(SECOND_LOAD_FROM)
    jobs.load_by_month(events.filter(is_initial_load), table, replace=True)
    jobs.load_by_month(events.filter(~is_initial_load), table)
    loaded_events = table.read()
    return loaded_events.groupBy("event_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("points_spent").alias("total_spent"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def orders_monthly_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard's orders table and return monthly orders, distinct buyers and revenue."""
    orders = load(spark, data_dir, "orders").toDF(
        "order_id", "user_id", "amount", "order_time"
    )
    table = StoredTable(spark, new_work_folder(spark, "orders-by-month"))
    jobs.load_by_month(orders, table, "order_time", replace=True)
    loaded_orders = table.read()
    return loaded_orders.groupBy("order_month").agg(
        F.count("*").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        exact_sum(F.col("amount")).alias("turnover"),
    )


def events_expire_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the expiry job and return the retained daily metrics with their remaining raw row counts."""
    events = load(spark, data_dir, "user_events")
    work_dir = new_work_folder(spark, "expiry")
    raw = StoredTable(spark, f"{work_dir}/raw")
    states = StoredTable(spark, f"{work_dir}/states")
    load_tasks = [
        lambda: jobs.load_by_month(events, raw),
        lambda: states.append(build_rollup_state(events)),
    ]
    run_concurrently(spark, load_tasks)
    jobs.expire_events(raw, states, AS_OF)
    retained_counts = (
        raw.read()
        .groupBy(F.to_date("event_time").alias("event_date"), "event_type")
        .agg(F.count("*").alias("raw_rows_kept"))
    )
    return (
        finalize_rollup(states.read())
        .join(retained_counts, list(DAILY_KEYS), "left")
        .fillna(0, "raw_rows_kept")
    )


def events_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users eligible for archival without moving any data."""
    return find_inactive_users(load(spark, data_dir, "user_events"), AS_OF)


def events_archive_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archival job and return each user's activity with archived and live event counts."""
    events, archive, _ = _run_archival(spark, data_dir)
    archived_count = F.count_if(F.col("table") == "archive")
    return summarize_user_activity(
        union_with_label({"archive": archive.read(), "live": events.read()}, "table"),
        (archived_count > 0).alias("archived"),
        archived_count.alias("archived_rows"),
        F.count_if(F.col("table") == "live").alias("live_rows"),
    )


def events_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archival job and read its paginated JSON report."""
    *_, report = _run_archival(spark, data_dir)
    return (
        report.read().select(F.to_date("date").alias("report_date"), "*").drop("date")
    )


def _run_archival(
    spark: SparkSession, data_dir: str
) -> tuple[StoredTable, StoredTable, StoredTable]:
    """Run the archival job; return the live events, archive and daily report tables."""
    work_dir = new_work_folder(spark, "archival")
    events = StoredTable(
        spark, f"{work_dir}/events", initial=load(spark, data_dir, "user_events")
    )
    archive = StoredTable(spark, f"{work_dir}/archive")
    jobs.archive_inactive_users(events, archive, f"{work_dir}/reports", AS_OF)
    return events, archive, StoredTable(spark, f"{work_dir}/reports/{AS_OF.date()}")
