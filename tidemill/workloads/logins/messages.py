"""Convert logins between outbox rows and JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import from_epoch_seconds, to_epoch_seconds
from tidemill.operators.documents import decode_json
from tidemill.operators.mutation import update_where
from tidemill.sources.topics import json_messages

LOGIN_MESSAGE_SCHEMA = "struct<user: string, event: string, timestamp: double>"


def build_outbox_messages(outbox: DataFrame) -> DataFrame:
    """Build a message for each unsent row, keyed by ``login_id`` so consumers can deduplicate."""
    fields = {
        "user": F.col("username"),
        "event": F.col("event_type"),
        "timestamp": to_epoch_seconds(F.col("event_time")),
    }
    return json_messages(outbox.filter(_is_unsent()), F.col("login_id"), fields)


def flag_as_sent(outbox: DataFrame) -> DataFrame:
    """Flag unsent rows as sent. Call after publishing :func:`build_outbox_messages` output."""
    return update_where(outbox, _is_unsent(), {"sent_to_topic": F.lit(True)})


def decode_logins(messages: DataFrame) -> DataFrame:
    """Decode well-formed messages into typed rows. ``source_id`` identifies the outbox row."""
    return decode_json(messages, "payload", LOGIN_MESSAGE_SCHEMA).select(
        "partition_id",
        "msg_offset",
        F.col("msg_key").try_cast("bigint").alias("source_id"),
        F.col("body.user").alias("username"),
        F.col("body.event").alias("event_type"),
        F.col("body.timestamp").alias("epoch_seconds"),
        from_epoch_seconds(F.col("body.timestamp")).alias("event_time"),
    )


def get_last_activity(logins: DataFrame, event_type: str = "login") -> DataFrame:
    """Return each user's latest event time and event count for ``event_type``, newest first."""
    return (
        logins.filter(F.col("event_type") == event_type)
        .groupBy("username")
        .agg(
            F.max("event_time").alias("last_login"), F.count("*").alias("total_logins")
        )
        .orderBy(F.desc_nulls_last("last_login"))
    )


def _is_unsent() -> Column:
    """Return a predicate for unsent rows. Rows with a null flag are neither sent nor updated."""
    return ~F.col("sent_to_topic")
