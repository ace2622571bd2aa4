"""Named queries over all archived topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.documents import decode_json
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import (
    SCHEMAS,
    SECOND_LOAD_FROM,
    get_archived_topic,
    get_table_path,
)
from tidemill.sources.formats import stream_parquet
from tidemill.sources.tables import StoredTable
from tidemill.streaming.runs import append_stream
from tidemill.workloads.topics import jobs


def topic_replay_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition statistics for two replays from the earliest offsets, one week apart."""
    topic = get_archived_topic(spark, data_dir)
    stats_table = StoredTable(spark, new_work_folder(spark, "replays"))
    jobs.replay_topic(topic, stats_table, run_no=1, until=SECOND_LOAD_FROM)
    jobs.replay_topic(topic, stats_table, run_no=2)
    return stats_table.read()


def topic_decode_integer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and extract the integer field ``k`` from their JSON properties."""
    work_dir = new_work_folder(spark, "decoding")
    events = stream_parquet(
        spark, get_table_path(data_dir, "events"), SCHEMAS["events"]
    )
    decoded = decode_json(
        events, "props", "struct<k: int>", keep_malformed=True
    ).select("event_id", F.col("body.k").alias("decoded_value"))
    sink = StoredTable(spark, f"{work_dir}/decoded")
    append_stream(decoded, sink, f"{work_dir}/checkpoint")
    return sink.read()
