"""Named queries over the archived CDC topic."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import AS_OF, get_archived_topic
from tidemill.sources.tables import StoredTable
from tidemill.workloads.cdc import jobs
from tidemill.workloads.cdc.changes import (
    decode_changes,
    get_recent_changes,
    build_update_changelog,
)

_TOPIC = "row_changes"


def cdc_classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify changes as insert, update, delete or other, with the after image for inserts."""
    topic = get_archived_topic(spark, data_dir, _TOPIC)
    folder = new_work_folder(spark, "changes")
    table = StoredTable(spark, f"{folder}/classified")
    jobs.store_classified_changes(topic, table, f"{folder}/checkpoint")
    return table.read()


def cdc_update_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available messages and return the update changelog."""
    topic = get_archived_topic(spark, data_dir, _TOPIC)
    folder = new_work_folder(spark, "changelog")
    changelog = StoredTable(spark, f"{folder}/updates")
    jobs.log_updates(topic, changelog, f"{folder}/checkpoint", AS_OF)
    return changelog.read()


def cdc_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent updates by arrival time."""
    messages = get_archived_topic(spark, data_dir, _TOPIC).read()
    return get_recent_changes(build_update_changelog(decode_changes(messages)))


def cdc_upsert_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica of the source table by merging all captured changes."""
    topic = get_archived_topic(spark, data_dir, _TOPIC)
    folder = new_work_folder(spark, "replica")
    replica = StoredTable(spark, f"{folder}/rows")
    return jobs.maintain_replica(topic, replica, f"{folder}/checkpoint")
