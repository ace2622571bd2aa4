"""Run streaming queries into stored tables with exactly-once semantics.

All functions here block. Without ``every``, they process the available data and return, which
suits scheduled jobs. With a trigger interval such as ``"10 seconds"``, they run until stopped. The
same checkpoint works in both modes.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.concurrent import run_concurrently
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.tables import StoredTable

BatchHandler = Callable[[DataFrame, str], None]


def run_batches(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, every: str | None = None
) -> None:
    """Call ``handler(batch, label)`` for each micro-batch.

    On restart, Spark replays the unfinished batch with the same label; pass the label to
    :class:`StoredTable` writes to make them idempotent. Labels differ between checkpoints, so a new
    stream writing to an existing table is not mistaken for a replay.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "the stream's id is unknown; leave PYSPARK_PIN_THREAD switched on"
            )
        handler(batch, f"{query_id[:13]}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_repeatedly(
    spark: SparkSession, action: Callable[[], None], every: str | None
) -> None:
    """Run an action that tracks its own progress, either once or on a streaming trigger."""
    if not every:
        action()
        return
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    run_batches(ticks, lambda *_: action(), new_work_folder(spark, "ticks"), every)


def append_stream(
    stream: DataFrame, table: StoredTable, checkpoint: str, every: str | None = None
) -> None:
    """Append a stream to a table, creating the table if it does not exist."""

    def append_batch(batch: DataFrame, label: str) -> None:
        if label in table.labels():
            # Already committed, but a stateful query must evaluate the batch to advance its state.
            batch.write.format("noop").mode("append").save()
        else:
            table.append(batch, label)

    table.create(stream.schema)
    run_batches(stream, append_batch, checkpoint, every)


def fan_out_batches(
    stream: DataFrame,
    handlers: Sequence[BatchHandler],
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Run the handlers concurrently on each micro-batch, reading and decoding it only once."""

    def run_handlers(batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            run_concurrently(
                batch.sparkSession, [partial(fn, batch, label) for fn in handlers]
            )
        finally:
            batch.unpersist()

    run_batches(
        stream, run_handlers if len(handlers) > 1 else handlers[0], checkpoint, every
    )
