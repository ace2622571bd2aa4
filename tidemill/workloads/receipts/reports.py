"""Parse JSON receipts into sale lines and build reports from them.

Aggregates reuse the column names of their input, so every report accepts either sale lines or
stored partial aggregates from any number of batches. ``per`` lists columns to partition a report
by, such as ``window_start``. Without it, ranking is global and the earliest window ranks first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import (
    amount_exceeds,
    amount_to_double,
    sum_amounts,
    to_amount,
)
from tidemill.functions.times import floor_time, parse_iso_time
from tidemill.operators.documents import decode_json
from tidemill.operators.rows import filter_computed, top_k

# Schema of the receipt payload sent by point-of-sale terminals.
RECEIPT_SCHEMA = """struct<
    store_id: int, store_name: string, cashier_id: int, cashier_name: string,
    check_id: string, timestamp: string,
    items: array<struct<
        item_id: string, category: string, item_name: string, price: double, quantity: int
    >>
>"""


def parse_receipt_items(messages: DataFrame) -> DataFrame:
    """Return one row per line item, skipping malformed messages. ``ts`` is null if unparseable."""
    receipts = decode_json(messages, "payload", RECEIPT_SCHEMA).withColumn(
        "ts", parse_iso_time(F.col("body.timestamp"))
    )
    return receipts.select(
        "*", F.posexplode("body.items").alias("index", "item")
    ).select(
        "partition_id",
        "msg_offset",
        "arrived_at",
        (F.col("index") + 1).alias("item_no"),
        "body.store_name",
        "body.check_id",
        "ts",
        "item.category",
        "item.item_name",
        "item.price",
        "item.quantity",
        (F.col("item.price") * F.col("item.quantity")).alias("item_total"),
    )


def build_sale_lines(items: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Keep items with a timestamp and add their window, exact ``revenue`` and a line count of 1."""
    return filter_computed(items, F.col("ts").isNotNull()).select(
        "arrived_at",
        "ts",
        floor_time(F.col("ts"), window_seconds).alias("window_start"),
        "store_name",
        "check_id",
        "category",
        "item_name",
        to_amount(F.col("price"), times=F.col("quantity")).alias("revenue"),
        F.lit(1).cast("bigint").alias("line_count"),
    )


def store_totals(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per window and store."""
    return _sum_revenue_by(lines, [*per, "window_start", "store_name"])


def receipt_totals(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per receipt. Receipts are not deduplicated, so one sent twice counts twice."""
    return _sum_revenue_by(lines, [*per, "check_id", "store_name", "ts"])


def item_totals(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count sale lines (not units sold) per window and item."""
    keys = dict.fromkeys([*per, "window_start", "category", "item_name"])
    return lines.groupBy(*keys).agg(F.sum("line_count").alias("line_count"))


def top_stores(lines: DataFrame, k: int = 5, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` stores, ordered by window and then by ``store_revenue`` descending."""
    stores = _with_revenue_value(store_totals(lines, per), "store_revenue")
    return _rank_top_k(stores, k, per, "window_start", "store_revenue", ["store_name"])


def large_receipts(
    lines: DataFrame,
    threshold: float = 500,
    k: int | None = 10,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` earliest receipts with ``check_total`` above the threshold.

    If ``k`` is None, return all receipts above the threshold.
    """
    filtered_totals = receipt_totals(lines, per).filter(
        amount_exceeds(F.col("revenue"), threshold)
    )
    receipts = _with_revenue_value(filtered_totals, "check_total")
    if k is None:
        return receipts
    return _rank_top_k(
        receipts, k, per, "ts", "check_total", ["check_id", "store_name"]
    )


def popular_items(lines: DataFrame, k: int = 10, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` items, ordered by window and then by ``line_count`` descending."""
    items = item_totals(lines, per)
    return _rank_top_k(
        items, k, per, "window_start", "line_count", ["category", "item_name"]
    )


def _sum_revenue_by(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines.groupBy(*dict.fromkeys(keys)).agg(
        sum_amounts(F.col("revenue")).alias("revenue")
    )


def _with_revenue_value(totals: DataFrame, output_col: str) -> DataFrame:
    return totals.withColumn(output_col, amount_to_double(F.col("revenue"))).drop(
        "revenue"
    )


def _rank_top_k(
    totals: DataFrame,
    k: int,
    per: Sequence[str],
    time_col: str,
    metric_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    order_by = [
        F.asc_nulls_last(time_col),
        F.desc_nulls_last(metric_col),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    return top_k(totals, k, order_by, per)
