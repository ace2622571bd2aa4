"""Named queries over the archived receipt messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import to_amount
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import get_table_path
from tidemill.sources.tables import StoredTable
from tidemill.sources.topics import FolderTopic
from tidemill.workloads.receipts import jobs
from tidemill.workloads.receipts.reports import large_receipts, parse_receipt_items
from tidemill.workloads.topics.jobs import preview_topic


def receipt_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the receipts into a table and return one typed row per line item."""
    work_dir = new_work_folder(spark, "receipt-items")
    items_table = StoredTable(spark, f"{work_dir}/items")
    jobs.store_receipt_items(
        _get_receipt_topic(spark, data_dir), items_table, f"{work_dir}/checkpoint"
    )
    return items_table.read().drop("arrived_at")


def receipt_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top stores, large receipts and popular items per five-minute arrival-time batch."""
    work_dir = new_work_folder(spark, "receipt-reports")
    return jobs.report_receipt_batches(
        _get_receipt_topic(spark, data_dir), work_dir, f"{work_dir}/checkpoint"
    )


def receipt_top_stores_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by revenue in each ten-second window."""
    work_dir = new_work_folder(spark, "store-ranking")
    return jobs.rank_stores(
        _get_receipt_topic(spark, data_dir), work_dir, f"{work_dir}/checkpoint"
    )


def receipt_popular_items_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently purchased items in each ten-second window."""
    work_dir = new_work_folder(spark, "item-ranking")
    return jobs.rank_items(
        _get_receipt_topic(spark, data_dir), work_dir, f"{work_dir}/checkpoint"
    )


def receipt_revenue_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store for each ten-second window closed by the watermark."""
    work_dir = new_work_folder(spark, "closed-windows")
    revenue_table = StoredTable(spark, f"{work_dir}/revenue")
    jobs.store_closed_windows(
        _get_receipt_topic(spark, data_dir), revenue_table, f"{work_dir}/checkpoint"
    )
    return revenue_table.read()


def receipt_large_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receipts above the anomaly threshold, earliest first and null timestamps last."""
    lines = parse_receipt_items(_get_receipt_topic(spark, data_dir).read()).withColumn(
        "revenue", to_amount(F.col("price"), times=F.col("quantity"))
    )
    return large_receipts(lines, k=None).orderBy(
        F.asc_nulls_last("ts"), F.desc("check_total")
    )


def receipt_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print ten raw messages per batch without truncation, and return the printed rows."""
    work_dir = new_work_folder(spark, "preview")
    preview_table = StoredTable(spark, f"{work_dir}/shown")
    preview_topic(
        _get_receipt_topic(spark, data_dir),
        f"{work_dir}/checkpoint",
        shown=preview_table,
    )
    return preview_table.read()


def _get_receipt_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, get_table_path(data_dir, "receipt_messages"))
