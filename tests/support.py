"""Helpers for building test inputs, collecting results and simulating job failures."""

import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tidemill.operators.skew import HOT_KEY_SETTING
from tidemill.plans.inspection import PlanSummary, summarize_plan
from tidemill.sources.folders import MarkerFolder
from tidemill.sources.formats import from_rows
from tidemill.sources.topics import FolderTopic

NOW = datetime(2025, 6, 17, 12)

LARGE_DATA_CONF = {
    HOT_KEY_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def ordered_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return [tuple(map(without_zone, record.values())) for record in records]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return sorted(ordered_rows(df, *columns), key=nulls_last)


def nulls_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def without_zone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    inputs,
    data_type: str = "string",
) -> dict:
    """Apply a column function to the inputs and return a mapping from input to result."""
    df = from_rows(spark, [[value] for value in inputs], f"value {data_type}")
    results = ordered_rows(df.select(column_fn(F.col("value")).alias("result")))
    return {value: result for value, (result,) in zip(inputs, results, strict=True)}


def write_text_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write each list of lines to a text file in ``folder`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def write_stream_batch(batch: pa.Table, folder: Path) -> None:
    """Write a batch as a new Parquet file in a streaming source folder."""
    folder.mkdir(exist_ok=True)
    file_no = len(list(folder.iterdir()))
    path = folder / f"{file_no}.parquet"
    pq.write_table(batch, path)
    # The file stream source orders files by modification time, so each mtime must be unique.
    os.utime(path, (NOW.timestamp() + file_no,) * 2)


class FakeTopic:
    """A file-backed topic for tests. Each call to ``send`` produces one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.topic = FolderTopic(spark, str(folder), files_per_batch=1).create()
        self._folder = folder
        self._next_offset: dict[int, int] = {}

    def send(
        self, *payloads: dict | str | None, partition: int = 0, at: datetime = NOW
    ) -> None:
        start_offset = self._next_offset.get(partition, 0)
        self._next_offset[partition] = start_offset + len(payloads)
        serialized = [json.dumps(p) if isinstance(p, dict) else p for p in payloads]
        messages = {
            "partition_id": [partition] * len(serialized),
            "msg_offset": range(start_offset, start_offset + len(serialized)),
            "arrived_at": [at] * len(serialized),
            "payload": pa.array(serialized, pa.string()),
        }
        write_stream_batch(pa.table(messages), self._folder)


@contextmanager
def watching_stored_plans(look: Callable[[PlanSummary], None]) -> Iterator[None]:
    """Call ``look`` with the plan of every DataFrame written or checkpointed on any thread."""

    def instrument(method: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object) -> object:
            look(summarize_plan(df))
            return method(df, *args)

        return wrapper

    write = instrument(ClassicDataFrame.write.fget)
    checkpoint = instrument(ClassicDataFrame.checkpoint)
    with mock.patch.multiple(
        ClassicDataFrame, write=property(write), checkpoint=checkpoint
    ):
        yield


class _SimulatedCrash(Exception):
    pass


def run_with_restarts(job: Callable[[], object]) -> object:
    """Run a job, simulating a crash after each commit and restarting until it completes."""
    original_add = MarkerFolder.add

    def add_and_crash(folder: MarkerFolder, name: str, text: str = "") -> None:
        original_add(folder, name, text)
        raise _SimulatedCrash("stopped by the test")

    with mock.patch.object(MarkerFolder, "add", add_and_crash):
        for _ in range(40):
            try:
                return job()
            except (_SimulatedCrash, StreamingQueryException) as error:
                if "stopped by the test" not in str(error):
                    raise
    raise AssertionError("the job keeps repeating a write")
