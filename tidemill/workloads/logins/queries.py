"""Named queries over the login outbox and the archived login topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import get_archived_topic, load
from tidemill.sources.tables import StoredTable
from tidemill.sources.topics import FolderTopic
from tidemill.workloads.logins import jobs
from tidemill.workloads.logins.messages import decode_logins, get_last_activity


def login_outbox_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the outbox to a topic, then read back and decode the published messages."""
    work_dir = new_work_folder(spark, "relay")
    outbox = StoredTable(
        spark, f"{work_dir}/outbox", initial=load(spark, data_dir, "user_logins")
    )
    topic = FolderTopic(spark, f"{work_dir}/topic").create()
    jobs.relay_outbox(outbox, topic)
    return decode_logins(topic.read()).select(
        F.col("source_id").alias("login_id"), "username", "event_type", "epoch_seconds"
    )


def login_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login topic into a typed table and return its contents."""
    work_dir = new_work_folder(spark, "login-ingest")
    table = StoredTable(spark, f"{work_dir}/logins")
    jobs.ingest_logins(
        get_archived_topic(spark, data_dir, "logins"), table, f"{work_dir}/checkpoint"
    )
    return table.read()


def login_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest login time and login count, newest first."""
    return get_last_activity(load(spark, data_dir, "user_logins"))
