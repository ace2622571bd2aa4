"""Transforms for CDC envelopes: ``before`` and ``after`` images, operation and log position."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import (
    floor_time,
    from_epoch_micros,
    timestamp_literal,
    parse_iso_time,
)
from tidemill.operators.documents import decode_json
from tidemill.operators.rows import deduplicate, top_k

# created_at is a variant because connectors send it as either a string or epoch microseconds.
ENVELOPE_SCHEMA = """struct<
    op: string,
    before: struct<id: bigint>,
    after: struct<id: bigint, name: string, created_at: variant>,
    source: struct<lsn: bigint>
>"""

# The envelope's operation codes.
INSERT = "c"
SNAPSHOT = "r"
UPDATE = "u"
DELETE = "d"


def decode_changes(messages: DataFrame) -> DataFrame:
    """Parse each envelope and flatten its after image, dropping tombstones and malformed JSON."""
    return decode_json(messages, "payload", ENVELOPE_SCHEMA).select(
        "partition_id",
        "msg_offset",
        "arrived_at",
        "body.op",
        "body.source.lsn",
        F.col("body.before.id").alias("old_id"),
        F.col("body.after.id").alias("row_id"),
        F.col("body.after.name").alias("row_name"),
        _parse_creation_time(F.col("body.after.created_at")).alias("created_at"),
    )


def classify_changes(changes: DataFrame) -> DataFrame:
    """Classify changes as insert, update, delete or other. Only inserts keep their after image."""
    op = F.col("op")
    kind = (
        F.when(op == INSERT, "insert")
        .when(op == UPDATE, "update")
        .when(op == DELETE, "delete")
    )
    after_image_cols = ("row_id", "row_name", "created_at")
    return changes.select(
        "partition_id",
        "msg_offset",
        "op",
        kind.otherwise("other").alias("change_kind"),
        *(F.when(op == INSERT, F.col(name)).alias(name) for name in after_image_cols),
    )


def build_update_changelog(
    changes: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each update's after image, logged at ``as_of`` or its arrival time, in whole seconds.

    Nulls default to 0 for the ID, an empty string for the name, and the log time for created_at.
    """
    logged_at = floor_time(timestamp_literal(as_of) if as_of else F.col("arrived_at"))
    return changes.filter(F.col("op") == UPDATE).select(
        "partition_id",
        "msg_offset",
        F.coalesce("row_id", F.lit(0)).alias("row_id"),
        F.coalesce("row_name", F.lit("")).alias("row_name"),
        F.coalesce(floor_time(F.col("created_at")), logged_at).alias("created_at"),
        "op",
        logged_at.alias("ts"),
    )


def get_recent_changes(changelog: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent changelog entries."""
    entries = changelog.select("partition_id", "msg_offset", "row_id", "row_name", "ts")
    return top_k(
        entries, n, [F.desc("ts"), F.desc("msg_offset"), F.desc("partition_id")]
    )


def get_row_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to row versions keyed by ``row_id``, dropping unknown ops and null keys."""
    op = F.col("op")
    row_id = F.when(op == DELETE, F.col("old_id")).when(
        op.isin(INSERT, SNAPSHOT, UPDATE), F.col("row_id")
    )
    return changes.select(
        row_id.alias("row_id"),
        "row_name",
        "created_at",
        "lsn",
        "partition_id",
        "msg_offset",
        (op == DELETE).alias("deleted"),
    ).filter(F.col("row_id").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each row by source log sequence number (LSN).

    Deletes are retained so that a redelivered older change cannot restore a deleted row.
    """
    newest_first = [
        F.desc_nulls_last(name) for name in ("lsn", "partition_id", "msg_offset")
    ]
    return deduplicate(versions, ["row_id"], newest_first)


def get_current_rows(versions: DataFrame) -> DataFrame:
    """Reconstruct the current state of the source table from its row versions."""
    active_rows = latest_versions(versions).filter(~F.col("deleted"))
    return active_rows.select("row_id", "row_name", "created_at", "lsn")


def _parse_creation_time(value: Column) -> Column:
    json_type = F.schema_of_variant(value)
    return F.when(
        json_type == "BIGINT", from_epoch_micros(value.try_cast("bigint"))
    ).when(json_type == "STRING", parse_iso_time(value.try_cast("string")))
