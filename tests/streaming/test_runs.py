import pytest
from pyspark.errors import StreamingQueryException

from tests.support import rows
from tidemill.streaming.runs import (
    append_stream,
    fan_out_batches,
    run_batches,
    run_repeatedly,
)


def test_new_checkpoint_is_not_treated_as_batch_replay(feed, table, tmp_path):
    feed.send("a")
    for name in ("first", "first", "second"):
        append_stream(
            feed.topic.stream().select("payload"), table("t"), str(tmp_path / name)
        )
    assert rows(table("t").read()) == [("a",), ("a",)]


def test_failed_handler_recovers_without_duplicating_other_writes(
    feed, table, checkpoint
):
    def fail(batch_df, label):
        raise OSError("the storage is away")

    feed.send("a")
    stream_df = feed.topic.stream().select("payload")
    with pytest.raises(StreamingQueryException, match="the storage is away"):
        fan_out_batches(stream_df, [table("one").append, fail], checkpoint)
    fan_out_batches(stream_df, [table("one").append, table("two").append], checkpoint)
    assert rows(table("one").read()) == rows(table("two").read()) == [("a",)]


def test_stream_with_trigger_interval_processes_messages_sent_after_start(
    spark, feed, checkpoint
):
    def process_batch(batch_df, label):
        if rows(batch_df, "payload") == [("later",)]:
            raise InterruptedError("saw the later message")
        feed.send("later")

    feed.send("first")
    with pytest.raises(StreamingQueryException, match="saw the later message"):
        run_batches(
            feed.topic.stream(), process_batch, checkpoint, every="100 milliseconds"
        )
    assert not spark.streams.active


def test_action_runs_once_or_on_every_trigger(spark):
    calls = []

    def action():
        calls.append(True)
        if len(calls) == 3:
            raise InterruptedError("enough")

    run_repeatedly(spark, action, every=None)
    assert len(calls) == 1
    with pytest.raises(StreamingQueryException, match="enough"):
        run_repeatedly(spark, action, every="100 milliseconds")
