"""Named queries over the archived sales imports topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_whole
from tidemill.operators.joins import lookup_join
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import AS_OF, get_archived_topic, load
from tidemill.sources.tables import StoredTable
from tidemill.sources.topics import FolderTopic
from tidemill.workloads.imports import jobs
from tidemill.workloads.imports.framing import SALE_COLUMNS, decode_markers
from tidemill.workloads.retail.cleaning import standardize_sales

_TOPIC = "sales_imports"


def import_marked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all imports whose end marker has arrived and return the resulting sales table."""
    topic = get_archived_topic(spark, data_dir, _TOPIC)
    work_dir = new_work_folder(spark, "imports")
    sales = StoredTable(spark, f"{work_dir}/sales")
    ledger = StoredTable(spark, f"{work_dir}/ledger")
    jobs.load_marked_imports(topic, sales, ledger, f"{work_dir}/checkpoint", AS_OF)
    return sales.read()


def import_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ledger row per end marker, with the declared and actual row counts."""
    ledger = StoredTable(spark, new_work_folder(spark, "ledger"))
    jobs.rebuild_ledger(get_archived_topic(spark, data_dir, _TOPIC), ledger, AS_OF)
    return ledger.read().drop("import_comment")


def import_send_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer retail sales through a topic as daily imports and join them to the ledger."""
    source_df = standardize_sales(load(spark, data_dir, "retail_transactions")).select(
        F.col("transaction_date").alias("import_date"),
        parse_whole(F.substr("transaction_id", F.lit(2))).alias("sale_id"),
        F.col("item").alias("product"),
        F.col("total_spent").alias("amount"),
        F.col("sale_location").alias("region"),
    )
    work_dir = new_work_folder(spark, "sales-transfer")
    sales = StoredTable(spark, f"{work_dir}/sales")
    ledger = StoredTable(spark, f"{work_dir}/ledger")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    jobs.transfer_sales(
        source_df, topic, sales, ledger, f"{work_dir}/checkpoint", AS_OF
    )
    joined_df = lookup_join(
        sales.read(), ledger.read(), ["partition_id", "marker_offset"]
    )
    ledger_columns = (
        "table_name",
        "last_import_date",
        "declared_rows",
        "load_timestamp",
        "import_comment",
    )
    return joined_df.select(*SALE_COLUMNS, *ledger_columns)


def import_freshness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every table with no import on the ``AS_OF`` date."""
    markers = decode_markers(get_archived_topic(spark, data_dir, _TOPIC).read())
    alerts = StoredTable(spark, new_work_folder(spark, "alerts"))
    jobs.check_freshness(markers, alerts, AS_OF.date(), ["shop.returns"])
    return alerts.read()
