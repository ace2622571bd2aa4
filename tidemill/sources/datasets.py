"""Raw input tables for the named queries, stored as ``<data_dir>/<name>.parquet`` (file or folder)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.ordered import with_row_number
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.formats import read_parquet
from tidemill.sources.lines import write_lines
from tidemill.sources.named_files import write_files
from tidemill.sources.topics import FolderTopic

# Fixed current time for the named queries. Jobs take their as-of timestamp as an argument.
AS_OF = datetime(2025, 6, 17, 12)

# Cutoff timestamp for named queries that load their input in two runs.
SECOND_LOAD_FROM = datetime(2025, 6, 10)

SCHEMAS = {
    "activity_log": (
        "event_id string, user_id bigint, session_id string, time_text string,"
        " event_type string, amount double"
    ),
    "app_users": (
        "user_id bigint, full_name string, email string, user_role string, updated_at timestamp"
    ),
    "device_activity": (
        "user_id bigint, activity_date date, sessions_by_device map<string, bigint>,"
        " visited_pages array<string>, usability_rating double"
    ),
    "events": "event_id bigint, props string",
    "file_lines": "folder string, file_name string, line_no bigint, line_text string",
    "form_submissions": (
        "submission_id bigint, received_at timestamp, full_name string, birth_date string,"
        " balance string, email string, country string"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp",
    "retail_transactions": (
        "transaction_id string, customer_id string, category string, item string,"
        " price_per_unit string, quantity string, total_spent string, payment_method string,"
        " sale_location string, transaction_date string, discount_applied string"
    ),
    "titles": (
        "title string, title_type string, genres string, release_year int, catalog_id string,"
        " average_rating double, num_votes int, available_countries string"
    ),
    "user_events": (
        "event_id bigint, user_id bigint, event_type string, points_spent bigint,"
        " event_time timestamp, user_info struct<registration_date: timestamp>, metadata string,"
        " inserted_at timestamp"
    ),
    "user_logins": (
        "login_id bigint, username string, event_type string, event_time timestamp,"
        " sent_to_topic boolean"
    ),
    "user_writes": (
        "write_id bigint, op string, user_id bigint, set_columns array<string>, full_name string,"
        " email string, user_role string, written_at timestamp, written_by string"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Timezone-naive timestamps are read as UTC."""
    return read_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def read_archived_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` for one archived landing folder."""
    return (
        load(spark, data_dir, "file_lines")
        .filter(F.col("folder") == folder)
        .drop("folder")
    )


def restore_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Restore an archived folder's files to a new work folder and return its path."""
    path = new_work_folder(spark, folder)
    write_files(read_archived_lines(spark, data_dir, folder), path)
    return path


def with_archived_line_numbers(df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Map ``line_no`` from restored files back to the archived numbering, which may have gaps."""
    numbers_df = archive_df.select("file_name", "line_no")
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))
    if (
        numbers_df.groupBy("file_name")
        .agg(is_contiguous.alias("gapless"))
        .filter("NOT gapless")
        .isEmpty()
    ):
        return df
    positions_df = with_row_number(numbers_df, "position", ["line_no"], ["file_name"])
    renamed_df = df.withColumnRenamed("line_no", "position")
    return renamed_df.join(positions_df, ["file_name", "position"]).select(*df.columns)


def restore_lines(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Restore lines like :func:`restore_files`, without preserving file names or line order.

    This avoids a shuffle and keeps a single task from having to write a very large file.
    """
    path = new_work_folder(spark, folder)
    write_lines(read_archived_lines(spark, data_dir, folder), path)
    return path


def get_archived_topic(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> FolderTopic:
    """Return one topic from the message archive, or all topics if no name is given."""
    return FolderTopic(spark, get_table_path(data_dir, "topic_messages"), name)
