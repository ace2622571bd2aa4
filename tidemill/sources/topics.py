"""Message topics with a common schema, backed by Kafka or a folder of Parquet files."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import configure
from tidemill.sources.folders import ensure_exists
from tidemill.sources.formats import read_parquet, stream_parquet

MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, arrived_at timestamp,"
    " msg_key string, payload string"
)

# Default micro-batch size limits for reading a backlog. The topic address can override them.
FILES_PER_BATCH = 1_000
MESSAGES_PER_BATCH = 20_000_000


class Topic(ABC):
    """A message log with the columns of ``MESSAGE_SCHEMA``."""

    spark: SparkSession

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest unless resuming from a checkpoint."""

    @abstractmethod
    def in_batches(self) -> "Topic":
        """Return a copy with a batch size limit, for jobs unaffected by batch boundaries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all available messages as a batch, without tracking offsets."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish messages with ``msg_key`` and ``payload`` columns. Delivery is at least once."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files, such as a broker archive. ``name`` filters to one topic.

    There is no broker, so partitions, offsets and arrival times are null unless the publisher
    supplies them.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    files_per_batch: int | None = None

    def create(self) -> "FolderTopic":
        """Create the folder if missing, so the topic is readable before its first message."""
        ensure_exists(self.spark, self.path)
        return self

    def stream(self) -> DataFrame:
        messages = stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        return self._own(messages)

    def in_batches(self) -> "FolderTopic":
        return replace(self, files_per_batch=self.files_per_batch or FILES_PER_BATCH)

    def read(self) -> DataFrame:
        return self._own(read_parquet(self.spark, self.path, MESSAGE_SCHEMA))

    def publish(self, messages: DataFrame) -> None:
        records = (
            messages.withColumn("topic", F.lit(self.name)) if self.name else messages
        )
        records.write.mode("append").parquet(self.path)

    def _own(self, messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("topic") == self.name) if self.name else messages


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the Spark Kafka connector and passes ``options`` through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        reader = configure(self.spark).readStream.format("kafka")
        return from_kafka_records(reader.options(**self._read_options()).load())

    def in_batches(self) -> "KafkaTopic":
        limit = {"maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH)}
        return replace(self, options={**limit, **self.options})

    def read(self) -> DataFrame:
        reader = configure(self.spark).read.format("kafka")
        return from_kafka_records(reader.options(**self._read_options()).load())

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _read_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``kafka://host:port/name``, ``path`` or ``path#name``.

    Pass options as a query string, ``?name=value&...``. Kafka topics accept connector options such
    as ``maxOffsetsPerTrigger``; folder topics accept only ``maxFilesPerTrigger``.
    """
    address, _, query = address.partition("?")
    options = dict(parse_qsl(query, strict_parsing=True))
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not (servers and name):
            raise ValueError(f"expected kafka://host:port/name, not {address!r}")
        return KafkaTopic(spark, servers, name, options)
    files_per_batch = int(options.pop("maxFilesPerTrigger", 0))
    if options:
        raise ValueError(f"a folder of messages has no option {', '.join(options)}")
    path, _, name = address.partition("#")
    return FolderTopic(spark, path, name or None, files_per_batch or None)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``MESSAGE_SCHEMA``."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def json_messages(
    df: DataFrame, key: Column, fields: Mapping[str, Column]
) -> DataFrame:
    """Build one publishable message per row, serializing ``fields`` as its JSON payload."""
    body = F.struct(*(value.alias(name) for name, value in fields.items()))
    return df.select(
        key.cast("string").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"),
    )
