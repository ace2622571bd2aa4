import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import NOW, rows
from tidemill.sources import topics
from tidemill.sources.formats import from_rows


def test_open_topic_parses_kafka_and_folder_addresses(spark):
    kafka_topic = topics.open_topic(
        spark, "kafka://a.example:9092,b.example:9092/sales"
    )
    assert kafka_topic == topics.KafkaTopic(
        spark, "a.example:9092,b.example:9092", "sales"
    )
    assert topics.open_topic(spark, "/log#sales") == topics.FolderTopic(
        spark, "/log", "sales"
    )
    assert topics.open_topic(spark, "/log") == topics.FolderTopic(spark, "/log")
    with pytest.raises(ValueError, match="kafka://"):
        topics.open_topic(spark, "kafka://a.example:9092")


def test_open_topic_parses_batch_size_limits(spark):
    kafka_topic = topics.open_topic(
        spark, "kafka://a.example:9092/sales?maxOffsetsPerTrigger=500"
    )
    assert (kafka_topic.name, kafka_topic.options) == (
        "sales",
        {"maxOffsetsPerTrigger": "500"},
    )
    folder_topic = topics.open_topic(spark, "/log#sales?maxFilesPerTrigger=3")
    assert folder_topic == topics.FolderTopic(spark, "/log", "sales", files_per_batch=3)
    with pytest.raises(ValueError, match="maxOffsetsPerTrigger"):
        topics.open_topic(spark, "/log?maxOffsetsPerTrigger=500")


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = from_rows(
        spark,
        [[b"7", "я".encode(), "sales", 2, 40, NOW]],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.schema == StructType.fromDDL(topics.MESSAGE_SCHEMA)
    assert rows(messages_df) == [("sales", 2, 40, NOW, "7", "я")]


def test_topics_in_same_folder_are_isolated(spark, tmp_path):
    topic_a, topic_b = (
        topics.FolderTopic(spark, str(tmp_path), name) for name in ("a", "b")
    )
    fields = {"n": F.col("id"), "note": F.lit(None).cast("string")}
    topic_a.publish(topics.json_messages(spark.range(1), F.col("id"), fields))
    assert rows(topic_a.read(), "msg_key", "payload") == [("0", '{"n":0,"note":null}')]
    assert rows(topic_b.read()) == []


def test_default_batch_size_limit_applies_only_when_unset(spark):
    def open_batched_topic(address):
        return topics.open_topic(spark, address).in_batches()

    assert open_batched_topic("/log").files_per_batch == topics.FILES_PER_BATCH
    assert open_batched_topic("/log?maxFilesPerTrigger=3").files_per_batch == 3
    assert open_batched_topic("kafka://a.example/t").options.keys() == {
        "maxOffsetsPerTrigger"
    }
    configured_topic = open_batched_topic("kafka://a.example/t?maxOffsetsPerTrigger=5")
    assert configured_topic.options == {"maxOffsetsPerTrigger": "5"}
