"""Jobs that load, aggregate, monitor, expire and archive user events."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import as_utc, year_month
from tidemill.operators.joins import anti_join, lookup_join
from tidemill.operators.profiling import daily_volume_change, duplicate_keys
from tidemill.plans.concurrent import run_concurrently
from tidemill.plans.workspace import materialize
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import stream_parquet
from tidemill.sources.tables import Layout, StoredTable, write_tables
from tidemill.streaming.runs import run_batches
from tidemill.workloads.events.lifecycle import (
    build_archive_report,
    expire_rows,
    find_inactive_users,
)
from tidemill.workloads.events.retention import compute_cohort_retention
from tidemill.workloads.events.rollup import (
    merge_states,
    compute_monthly_rollup,
    finalize_rollup,
    build_rollup_state,
)


def load_by_month(
    rows: DataFrame,
    table: StoredTable,
    time_column: str = "event_time",
    replace: bool = False,
    run_id: str | None = None,
) -> None:
    """Append to or overwrite a table partitioned by month and sorted by time and user.

    The partition column is named after the time column, e.g. event_month for event_time. Loads are
    idempotent for a given run_id. Rows are range-partitioned by time, so the number of output
    files does not depend on the input order.
    """
    month_column = _month_column(time_column)
    sort_columns = [time_column, "user_id"]
    partitioned_df = rows.repartitionByRange(*sort_columns).withColumn(
        month_column, year_month(F.col(time_column))
    )
    write = table.replace if replace else table.append
    write(
        partitioned_df,
        run_id,
        layout=Layout(partition_by=[month_column], sort_by=sort_columns),
    )


def maintain_rollup(
    source: str,
    states: StoredTable,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> None:
    """Incrementally update the daily rollup states as Parquet event files arrive in a directory.

    Each micro-batch appends the states for its own events, so older events are never reread.
    """
    events = stream_parquet(
        states.spark, source, SCHEMAS["user_events"], files_per_batch
    )
    events = events.select("user_id", "event_type", "points_spent", "event_time")

    def append_states(batch_df: DataFrame, label: str) -> None:
        states.append(build_rollup_state(batch_df), label)
        states.compact_recent(merge_states)

    states.create(build_rollup_state(events).schema)
    run_batches(events, append_states, checkpoint, every)


def report_rollup(states: DataFrame, monthly: bool = False) -> DataFrame:
    """Return exact distinct users, points and actions per day or month, using only stored states."""
    metrics = compute_monthly_rollup(states) if monthly else finalize_rollup(states)
    return metrics.orderBy("month_start" if monthly else "event_date", "event_type")


def report_retention(
    events: DataFrame, first_day: int = 1, last_day: int = 7
) -> DataFrame:
    """Return the retention of each daily cohort within the given range of days."""
    return compute_cohort_retention(events, first_day, last_day).orderBy("cohort_date")


def monitor_table(
    rows: DataFrame,
    output_dir: str,
    time_column: str = "event_time",
    key: Sequence[str] = ("event_id",),
) -> None:
    """Check an append-only table for drops in daily volume and for duplicate keys.

    Writes the tables daily_volume and duplicate_keys.
    """
    checks = {
        "daily_volume": daily_volume_change(rows, time_column),
        "duplicate_keys": duplicate_keys(rows, key),
    }
    write_tables(output_dir, checks)


def expire_events(
    raw: StoredTable,
    states: StoredTable,
    as_of: datetime,
    raw_days: int = 30,
    rollup_days: int = 180,
) -> None:
    """Delete expired raw events and rollup states, each with its own retention period.

    For tables written by load_by_month, only the partition containing the cutoff is rewritten.
    Earlier partitions are marked as superseded, and later ones are left untouched.
    """

    def expire_table(table: StoredTable, time_column: str, ttl_days: int) -> None:
        version = table.version()
        month_column = _month_column(time_column)
        retained_df, expired_df = expire_rows(
            table.read(version), time_column, ttl_days, as_of
        )
        if month_column in table.layout().partition_by[:1]:
            cutoff_month = int(f"{as_utc(as_of) - timedelta(days=ttl_days):%Y%m}")
            months_df = (
                expired_df.filter(F.col(month_column) <= cutoff_month)
                .select(month_column)
                .distinct()
            )
            if affected_months := [month for (month,) in months_df.collect()]:
                replacement_df = retained_df.filter(
                    F.col(month_column).isin({cutoff_month} & set(affected_months))
                )
                table.replace_partitions(replacement_df, affected_months)
        elif not expired_df.isEmpty():
            table.replace(retained_df, version=version)

    ttl_policies = (raw, "event_time", raw_days), (states, "event_date", rollup_days)
    run_concurrently(
        raw.spark, [partial(expire_table, *policy) for policy in ttl_policies]
    )


def archive_inactive_users(
    events: StoredTable,
    archive: StoredTable,
    report_dir: str,
    as_of: datetime,
    registered_days: int = 30,
    idle_days: int = 14,
    page_size: int = 1_000,
) -> None:
    """Move all events of long-registered, inactive users to an archive and write a dated JSON report.

    The archive is written first, and only archived events are deleted. The next run completes any
    interrupted move, regardless of its own arguments. The daily report lists the users from all
    of that day's runs, one document per page, and is written even if no users were archived.
    """

    def write_report(users: DataFrame, report_date: date, label: str) -> None:
        report_table = StoredTable(users.sparkSession, f"{report_dir}/{report_date}")
        report_table.replace(
            build_archive_report(users, report_date, page_size),
            label,
            layout=Layout("json"),
        )

    _complete_moves(events, archive, write_report)
    run_date = as_utc(as_of).date()
    version = events.version()
    snapshot = events.read(version)
    archive.create(snapshot.schema)
    inactive_users = materialize(
        find_inactive_users(snapshot, as_of, registered_days, idle_days).select(
            "user_id"
        )
    )
    if not inactive_users.isEmpty():
        events_to_archive = lookup_join(
            snapshot, inactive_users, ["user_id"], "left_semi"
        )
        archive.append(events_to_archive, f"move_{run_date}_{version}")
        _complete_moves(events, archive, write_report)
    elif not _get_move_labels(archive, run_date):
        write_report(inactive_users, run_date, "nobody")


def _get_move_labels(archive: StoredTable, run_date: date | None = None) -> list[str]:
    """Return the archive's move labels, each encoding a run date and source table version."""
    return [
        label
        for label in archive.labels()
        if label.startswith(f"move_{run_date or ''}")
    ]


def _complete_moves(
    events: StoredTable,
    archive: StoredTable,
    write_report: Callable[[DataFrame, date, str], None],
) -> None:
    """Finish pending moves: write the report, then delete the archived events from the source."""
    committed_labels = set(events.labels())
    for label in (
        label for label in _get_move_labels(archive) if label not in committed_labels
    ):
        _, run_date, version = label.split("_")
        run_date = date.fromisoformat(run_date)
        version = int(version)
        archived_users = (
            archive.read_labelled(*_get_move_labels(archive, run_date))
            .select("user_id")
            .distinct()
        )
        write_report(materialize(archived_users), run_date, label)
        remaining_events = anti_join(
            events.read(version), archive.read_labelled(label), ["user_id"]
        )
        events.replace(remaining_events, label, version=version)


def _month_column(time_column: str) -> str:
    return f"{time_column.removesuffix('_time')}_month"
