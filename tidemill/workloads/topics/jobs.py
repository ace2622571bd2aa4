"""Generic consumer jobs that work with any topic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import timestamp_literal
from tidemill.operators.documents import decode_json
from tidemill.plans.workspace import materialize
from tidemill.sources.folders import MarkerFolder
from tidemill.sources.tables import StoredTable
from tidemill.sources.topics import Topic
from tidemill.streaming.runs import append_stream, run_batches


def consume_new_messages(
    topic: Topic,
    sink: StoredTable,
    checkpoint_root: str,
    consumer: str,
    run_no: int = 1,
    trigger_interval: str | None = None,
) -> None:
    """Append a named consumer's unread messages to ``sink``, tagged with the run number.

    A new consumer starts at the latest offsets, advancing its checkpoint past the backlog without
    reading it. Each later run resumes from the last committed offsets.
    """
    checkpoint = f"{checkpoint_root}/{consumer}/position"
    markers = MarkerFolder(topic.spark, f"{checkpoint_root}/{consumer}")
    messages = topic.stream().select(
        F.lit(run_no).alias("run_no"), "topic", "partition_id", "msg_offset", "payload"
    )
    if "subscribed" not in markers.names():
        run_batches(messages, lambda batch, batch_label: None, checkpoint)
        markers.add("subscribed")
    append_stream(messages, sink, checkpoint, trigger_interval)


def replay_topic(
    topic: Topic,
    stats_table: StoredTable,
    run_no: int = 1,
    until: datetime | None = None,
) -> None:
    """Replay a topic from the earliest offsets without checkpointing and append partition stats."""
    messages = topic.read()
    if until:
        messages = messages.filter(F.col("arrived_at") < timestamp_literal(until))
    partition_stats = messages.groupBy("topic", "partition_id").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
    )
    stats_table.append(partition_stats.select(F.lit(run_no).alias("run_no"), "*"))


def decode_topic(
    topic: Topic,
    schema: str,
    sink: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Append the fields of each JSON message, by a schema such as "k: int, note: string".

    Every message gives a row; the fields of a malformed one are null.
    """
    decoded = decode_json(
        topic.stream(), "payload", f"struct<{schema}>", keep_malformed=True
    )
    append_stream(
        decoded.select("partition_id", "msg_offset", "body.*"),
        sink,
        checkpoint,
        trigger_interval,
    )


def preview_topic(
    topic: Topic,
    checkpoint: str,
    rows: int = 10,
    shown: StoredTable | None = None,
    trigger_interval: str | None = None,
) -> None:
    """Print each batch's first raw messages untruncated, optionally appending them to ``shown``.

    Avoids Spark's console sink, which would first collect the whole batch on the driver.
    """
    messages = topic.stream().select(
        "arrived_at", "partition_id", "msg_offset", "payload"
    )

    def preview_batch(batch: DataFrame, batch_label: str) -> None:
        preview = materialize(
            batch.orderBy("arrived_at", "partition_id", "msg_offset").limit(rows)
        )
        preview.select(F.col("payload").alias("message")).show(rows, truncate=False)
        if shown is not None:
            shown.append(preview, batch_label)

    if shown is not None:
        shown.create(messages.schema)
    run_batches(messages, preview_batch, checkpoint, trigger_interval)
