"""Streaming jobs that consume a CDC topic, skipping tombstones and malformed JSON."""

from datetime import datetime

from pyspark.sql import DataFrame

from tidemill.sources.tables import StoredTable
from tidemill.sources.topics import Topic
from tidemill.streaming.runs import append_stream, run_batches
from tidemill.workloads.cdc.changes import (
    classify_changes,
    get_current_rows,
    decode_changes,
    latest_versions,
    get_row_versions,
    build_update_changelog,
)


def store_classified_changes(
    topic: Topic, table: StoredTable, checkpoint: str, every: str | None = None
) -> None:
    """Append every change to a table, classified as insert, update, delete or other."""
    append_stream(
        classify_changes(decode_changes(topic.stream())), table, checkpoint, every
    )


def log_updates(
    topic: Topic, changelog: StoredTable, checkpoint: str, as_of: datetime
) -> None:
    """Append the after image of every update since the last run to a changelog, then exit."""
    append_stream(
        build_update_changelog(decode_changes(topic.stream()), as_of),
        changelog,
        checkpoint,
    )


def maintain_replica(
    topic: Topic, replica: StoredTable, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Merge captured inserts, updates and deletes into a keyed table, and return its current rows.

    Each batch appends only its latest version of each row, so its cost scales with batch size.
    Versions are merged on read and during compaction. The result is independent of arrival order.
    """
    versions = get_row_versions(decode_changes(topic.stream()))

    def upsert_batch(batch: DataFrame, label: str) -> None:
        replica.append(latest_versions(batch), label)
        replica.compact(latest_versions)

    replica.create(versions.schema)
    run_batches(versions, upsert_batch, checkpoint, every)
    return get_current_rows(replica.read())
