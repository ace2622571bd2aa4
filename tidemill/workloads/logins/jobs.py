"""Jobs that publish logins from an outbox to a topic and ingest them into tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import floor_time
from tidemill.operators.joins import filter_to_key_range
from tidemill.operators.rows import deduplicate
from tidemill.plans.workspace import materialize
from tidemill.sources.jdbc import Database
from tidemill.sources.tables import Layout, StoredTable
from tidemill.sources.topics import Topic
from tidemill.streaming.runs import run_batches
from tidemill.workloads.logins.messages import (
    decode_logins,
    flag_as_sent,
    get_last_activity,
    build_outbox_messages,
)

_LOGIN_COLUMNS = ("username", "event_type", "event_time")


def relay_outbox(outbox: StoredTable, topic: Topic) -> None:
    """Publish unsent outbox rows as JSON messages, then flag them as sent.

    Delivery is at least once: if the job fails between the two steps, the next run republishes
    those rows with the same keys. Rows added concurrently remain unsent.
    """
    version = outbox.version()
    snapshot_df = outbox.read(version)
    messages = build_outbox_messages(snapshot_df)
    if not messages.isEmpty():
        topic.publish(messages)
        outbox.replace(flag_as_sent(snapshot_df), version=version)


def ingest_logins(
    topic: Topic,
    table: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Append login messages to a typed table, assigning each a new login_id."""
    logins = decode_logins(topic.stream()).select(
        "partition_id", "msg_offset", *_LOGIN_COLUMNS
    )
    table.create(f"login_id bigint, {logins.schema.toDDL()}")
    run_batches(
        logins,
        partial(table.append_numbered, id_column="login_id"),
        checkpoint,
        trigger_interval,
    )


def ingest_logins_to_database(
    topic: Topic,
    database: Database,
    table_name: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Append login messages to a relational database table with at-least-once delivery."""
    logins = decode_logins(topic.stream()).select(*_LOGIN_COLUMNS)
    run_batches(
        logins,
        lambda batch_df, _: database.append(batch_df, table_name),
        checkpoint,
        trigger_interval,
    )


def migrate_logins(
    outbox: StoredTable, topic: Topic, warehouse: StoredTable, checkpoint: str
) -> None:
    """Relay an outbox and load new messages into a warehouse table, deduplicated by source_id.

    The relay may republish a message after a failure, so keys already in the table are skipped.
    Messages without an ID as their key cannot be deduplicated and are always appended.
    """
    relay_outbox(outbox, topic)
    logins = (
        decode_logins(topic.stream())
        .withColumn("event_time", floor_time(F.col("event_time")))
        .select("source_id", *_LOGIN_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df = materialize(batch_df)
        has_key = F.col("source_id").isNotNull()
        existing_df = filter_to_key_range(warehouse.read(), batch_df, "source_id")
        deduped_df = deduplicate(
            batch_df.filter(has_key), ["source_id"], _LOGIN_COLUMNS
        )
        new_df = deduped_df.join(existing_df, "source_id", "left_anti")
        warehouse.append(new_df.unionByName(batch_df.filter(~has_key)), batch_label)

    warehouse.create(logins.schema, Layout(sort_by=["event_time"]))
    run_batches(logins, process_batch, checkpoint)


def report_last_activity(logins: DataFrame, event_type: str = "login") -> DataFrame:
    """Return each user's latest event time and event count for ``event_type``, newest first."""
    return get_last_activity(logins, event_type)
