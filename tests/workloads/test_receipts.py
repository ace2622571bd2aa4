"""The receipts and malformed messages in these tests are synthetic."""

from datetime import timedelta

import pytest

from tests.support import NOW, rows, run_with_restarts
from tidemill.sources import topics
from tidemill.sources.topics import FolderTopic
from tidemill.workloads.receipts import jobs


def timestamp_at(seconds):
    return NOW + timedelta(seconds=seconds)


def make_receipt(store, seconds, price, quantity=1, item="tea", check="c"):
    line_item = {
        "category": "food",
        "item_name": item,
        "price": price,
        "quantity": quantity,
    }
    timestamp = timestamp_at(seconds).isoformat()
    return {
        "store_name": store,
        "check_id": check,
        "timestamp": timestamp,
        "items": [line_item],
    }


def test_items_are_stored_exactly_once_across_restarts(feed, table, checkpoint):
    feed.send(make_receipt("North", 0, 2.5, 2), '{"items": [{', None)
    feed.send(make_receipt("North", 0, 2.5, 2))
    run_with_restarts(
        lambda: jobs.store_receipt_items(feed.topic, table("items"), checkpoint)
    )
    assert rows(table("items").read(), "msg_offset", "item_total") == [
        (0, 5.0),
        (3, 5.0),
    ]


@pytest.mark.usefixtures("eager_compaction")
def test_late_receipt_moves_unranked_store_into_ranking(feed, tmp_path, checkpoint):
    def run_job():
        return jobs.rank_stores(feed.topic, str(tmp_path / "reports"), checkpoint)

    feed.send(
        *(make_receipt(store, 1, price) for price, store in enumerate("ABCDEF", 1))
    )
    assert rows(run_job(), "place", "store_name") == list(enumerate("FEDCB", 1))
    feed.send(make_receipt("G", 600, 1))
    feed.send(make_receipt("A", 9, 5.5))
    ranking = rows(run_with_restarts(run_job))
    assert ranking[0] == (NOW, 1, "A", 6.5)
    assert "".join(store for _, _, store, _ in ranking) == "AFEDCG"


def test_item_ranking_aggregates_window_across_batches(feed, tmp_path, checkpoint):
    feed.send(
        make_receipt("A", 0, 1, item="tea"),
        make_receipt("A", 0, 1, quantity=50, item="jam"),
    )
    feed.send(make_receipt("B", 9, None, item="tea"))
    ranking = jobs.rank_items(feed.topic, str(tmp_path / "reports"), checkpoint)
    assert rows(ranking) == [(NOW, 1, "food", "tea", 2), (NOW, 2, "food", "jam", 1)]


def test_batch_reports_are_independent_of_micro_batching_and_restarts(
    spark, feed, tmp_path
):
    feed.send(
        make_receipt("A", 0, 600, check="refunded"),
        make_receipt("B", 1, 300, check="resent"),
    )
    feed.send(
        make_receipt("A", 0, 100, -1, check="refunded"),
        make_receipt("B", 1, 300, check="resent"),
    )
    feed.send(make_receipt("C", 0, 1), at=timestamp_at(300))

    def run_job(topic, name):
        return jobs.report_receipt_batches(
            topic, f"{tmp_path}/{name}", f"{tmp_path}/{name}/at"
        )

    incremental_reports = run_with_restarts(lambda: run_job(feed.topic, "pieces"))
    assert rows(incremental_reports) == rows(
        run_job(FolderTopic(spark, feed.topic.path), "whole")
    )
    large_receipts = incremental_reports.filter("report = 'large_receipts'")
    assert rows(large_receipts, "batch_start", "check_id", "amount") == [
        (NOW, "resent", 600.0)
    ]


def test_refund_removes_receipt_from_large_receipts_report(feed, tmp_path, checkpoint):
    feed.send(make_receipt("A", 0, 600))
    feed.send(make_receipt("A", 0, 600, -1))
    reports = jobs.report_receipt_batches(
        feed.topic, str(tmp_path / "reports"), checkpoint
    )
    assert rows(reports, "report", "amount") == [
        ("popular_items", 2.0),
        ("top_stores", 0.0),
    ]


def test_window_stays_open_across_restart_and_drops_late_data_once_closed(
    spark, feed, table, checkpoint
):
    def run_job():
        jobs.store_closed_windows(feed.topic, table("revenue"), checkpoint)
        return rows(table("revenue").read())

    feed.send(make_receipt("A", 1, 0.1), make_receipt("A", 19, 7))
    assert run_job() == []
    feed.send(make_receipt("A", 9, 0.2), make_receipt("A", 21, 8))
    assert run_with_restarts(run_job) == [(NOW, "A", 2, 0.3)]
    feed.send(make_receipt("A", 2, 100), make_receipt("A", 31, 9))
    assert run_job() == [(NOW, "A", 2, 0.3), (timestamp_at(10), "A", 1, 7.0)]
    state = spark.read.format("statestore").load(checkpoint)
    assert rows(state, "key.window.start") == [(timestamp_at(20),), (timestamp_at(30),)]


@pytest.mark.usefixtures("eager_compaction")
def test_backlog_is_processed_in_bounded_batches_without_rewriting_old_periods(
    spark, feed, table, tmp_path, checkpoint, monkeypatch
):
    monkeypatch.setattr(topics, "FILES_PER_BATCH", 2)
    for window in range(12):
        feed.send(make_receipt("A", 10 * window, window))
    ranking = jobs.rank_stores(
        FolderTopic(spark, feed.topic.path), str(tmp_path), checkpoint
    )
    assert rows(ranking) == [
        (timestamp_at(10 * window), 1, "A", window) for window in range(12)
    ]

    totals = table("top_stores/totals")
    assert sum(map(bool, totals.labels())) == 6
    first_compaction = totals.read(version=4).inputFiles()
    assert first_compaction and set(first_compaction) < set(totals.read().inputFiles())
