"""The malformed messages in these tests are synthetic."""

from datetime import timedelta

from tests.support import NOW, FakeTopic, rows, run_with_restarts
from tidemill.workloads.receipts.queries import receipt_console_preview
from tidemill.workloads.topics import jobs


def test_each_consumer_starts_at_latest_offset_and_reads_all_later_messages(
    feed, table, tmp_path
):
    def consume(name, run_no):
        jobs.consume_new_messages(
            feed.topic, table(name), f"{tmp_path}/positions", name, run_no
        )
        return rows(table(name).read(), "run_no", "payload")

    feed.send("backlog")
    assert run_with_restarts(lambda: consume("early", 1)) == []
    feed.send("first", None)
    assert consume("late", 1) == []
    feed.send("second")
    delivered = [(2, "first"), (2, "second"), (2, None)]
    assert (
        run_with_restarts(lambda: consume("early", 2))
        == consume("early", 3)
        == delivered
    )
    assert consume("late", 2) == [(2, "second")]


def test_replay_reads_from_earliest_offset(feed, table):
    feed.send("я", None)
    feed.send("abc", at=NOW + timedelta(days=1))
    jobs.replay_topic(feed.topic, table("t"), run_no=1, until=NOW + timedelta(days=1))
    jobs.replay_topic(feed.topic, table("t"), run_no=2)
    run_stats = rows(
        table("t").read(), "run_no", "messages", "last_offset", "payload_bytes"
    )
    assert run_stats == [(1, 2, 1, 2), (2, 3, 2, 5)]


def test_every_message_is_decoded_to_a_row(feed, table, checkpoint):
    feed.send({"k": 1, "note": "a"}, {"k": "1", "note": "b"}, '{"k": 1, "note"')
    jobs.decode_topic(feed.topic, "k: int, note: string", table("t"), checkpoint)
    assert rows(table("t").read(), "k", "note") == [(1, "a"), (None, "b"), (None, None)]


def test_preview_prints_first_messages_of_each_batch_without_truncation(
    feed, checkpoint, capsys
):
    feed.send("x" * 500, "second", "third")
    feed.send("fourth")
    jobs.preview_topic(feed.topic, checkpoint, rows=2)
    stdout = capsys.readouterr().out
    assert "x" * 500 in stdout and "second" in stdout and "fourth" in stdout
    assert "third" not in stdout


def test_receipt_preview_prints_and_returns_first_ten_messages(spark, tmp_path, capsys):
    payloads = [None, "", '{"items": [', "x" * 500, *["я"] * 9]
    FakeTopic(spark, tmp_path / "receipt_messages.parquet").send(*payloads)
    preview_rows = rows(
        receipt_console_preview(spark, str(tmp_path)), "msg_offset", "payload"
    )
    assert preview_rows == list(enumerate(payloads[:10]))
    stdout = capsys.readouterr().out
    assert "x" * 500 in stdout and stdout.count("я") == 6
