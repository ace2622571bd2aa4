"""Streaming jobs that consume a receipts topic. All of them tolerate malformed messages."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import amount_to_double, sum_amounts
from tidemill.functions.times import floor_time
from tidemill.operators.reports import union_with_label
from tidemill.sources.tables import StoredTable
from tidemill.sources.topics import Topic
from tidemill.streaming.revisions import IncrementalReport
from tidemill.streaming.runs import append_stream, fan_out_batches
from tidemill.streaming.windows import tumbling_aggregate
from tidemill.workloads.receipts import reports
from tidemill.workloads.receipts.reports import parse_receipt_items, build_sale_lines

# A report's aggregation and ranking functions; both also accept ``per``.
_ReportSteps = tuple[Callable[..., DataFrame], Callable[..., DataFrame]]


def store_receipt_items(
    topic: Topic, items: StoredTable, checkpoint: str, every: str | None = None
) -> None:
    """Append one typed row per line item to a table."""
    append_stream(_read_item_stream(topic), items, checkpoint, every)


def report_receipt_batches(
    topic: Topic,
    report_dir: str,
    checkpoint: str,
    batch_seconds: int = 300,
    window_seconds: int = 10,
    large_total: float = 500,
    every: str | None = None,
) -> DataFrame:
    """Report top stores, large receipts and popular items for each arrival-time batch.

    Batches are intervals of broker time rather than Spark micro-batches, so the results do not
    depend on when the job runs. Returns all reports produced so far.
    """
    lines = build_sale_lines(_read_item_stream(topic), window_seconds).withColumn(
        "batch_start", floor_time(F.col("arrived_at"), batch_seconds)
    )
    rank_large_receipts = partial(reports.large_receipts, threshold=large_total)
    steps = {
        "top_stores": (reports.store_totals, reports.top_stores),
        "large_receipts": (reports.receipt_totals, rank_large_receipts),
        "popular_items": (reports.item_totals, reports.popular_items),
    }
    report_dfs = _run_streaming_reports(
        lines, steps, "batch_start", report_dir, checkpoint, every
    )
    return union_with_label(report_dfs).select(
        "batch_start",
        "report",
        "place",
        F.coalesce("window_start", "ts").alias("report_time"),
        "store_name",
        "check_id",
        "category",
        "item_name",
        F.coalesce("store_revenue", "check_total", "line_count").alias("amount"),
    )


def rank_stores(
    topic: Topic,
    report_dir: str,
    checkpoint: str,
    window_seconds: int = 10,
    places: int = 5,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return the top stores by revenue for each window.

    Late receipts always update their event-time window; there is no lateness limit.
    """
    lines = build_sale_lines(_read_item_stream(topic), window_seconds)
    steps = {
        "top_stores": (reports.store_totals, partial(reports.top_stores, k=places))
    }
    report_dfs = _run_streaming_reports(
        lines, steps, "window_start", report_dir, checkpoint, every
    )
    return report_dfs["top_stores"].select(
        "window_start", "place", "store_name", "store_revenue"
    )


def rank_items(
    topic: Topic,
    report_dir: str,
    checkpoint: str,
    window_seconds: int = 10,
    places: int = 10,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return the most frequently purchased items for each window.

    Late receipts always update their event-time window; there is no lateness limit.
    """
    lines = build_sale_lines(_read_item_stream(topic), window_seconds).drop("revenue")
    steps = {
        "popular_items": (reports.item_totals, partial(reports.popular_items, k=places))
    }
    report_dfs = _run_streaming_reports(
        lines, steps, "window_start", report_dir, checkpoint, every
    )
    return report_dfs["popular_items"].select(
        "window_start", "place", "category", "item_name", "line_count"
    )


def store_closed_windows(
    topic: Topic,
    revenue: StoredTable,
    checkpoint: str,
    window_seconds: int = 10,
    lateness_seconds: int = 10,
    every: str | None = None,
) -> None:
    """Append each store's revenue once per window, after the watermark passes the window end."""
    aggregates = [
        F.count("*").alias("line_count"),
        amount_to_double(sum_amounts(F.col("revenue"))).alias("store_revenue"),
    ]
    lines = build_sale_lines(parse_receipt_items(topic.stream())).select(
        "ts", "store_name", "revenue"
    )
    windowed_df = tumbling_aggregate(
        lines, "ts", ["store_name"], aggregates, window_seconds, lateness_seconds
    )
    append_stream(windowed_df, revenue, checkpoint, every)


def _read_item_stream(topic: Topic) -> DataFrame:
    return parse_receipt_items(topic.in_batches().stream())


def _run_streaming_reports(
    lines: DataFrame,
    steps: Mapping[str, _ReportSteps],
    period_col: str,
    report_dir: str,
    checkpoint: str,
    trigger_interval: str | None,
) -> dict[str, DataFrame]:
    """Stream into one incremental report per entry in ``steps`` and return the results by name."""
    incremental_reports = {
        name: IncrementalReport(
            lines.sparkSession,
            f"{report_dir}/{name}",
            period_col,
            summarize=partial(summarize, per=[period_col]),
            rank=partial(rank, per=[period_col]),
        )
        for name, (summarize, rank) in steps.items()
    }
    fan_out_batches(
        lines,
        [report.update for report in incremental_reports.values()],
        checkpoint,
        trigger_interval,
    )
    for report in incremental_reports.values():
        report.create(lines.schema)
    return {name: report.read() for name, report in incremental_reports.items()}
