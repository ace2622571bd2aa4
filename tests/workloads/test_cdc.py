"""The malformed messages in these tests are synthetic."""

import pytest

from tests.support import NOW, rows, run_with_restarts
from tidemill.workloads.cdc import jobs


def make_change_event(op, lsn, row_id, name=None):
    image = "before" if op == "d" else "after"
    return {"op": op, "source": {"lsn": lsn}, image: {"id": row_id, "name": name}}


BATCHES = [
    [
        make_change_event("c", 1, 1, "first"),
        make_change_event("c", 2, 2, "doomed"),
        '{"op": "d"',
    ],
    [make_change_event("u", 3, 1, "second"), make_change_event("d", 4, 2), None],
    [make_change_event("d", 5, 3), make_change_event("c", 6, 3, "reborn")],
    [make_change_event("c", 1, 1, "first"), make_change_event("c", 2, 2, "doomed")],
]


@pytest.mark.usefixtures("eager_compaction")
@pytest.mark.parametrize(
    "order", [(0, 1, 2, 3), (2, 1, 3, 0)], ids=["resent", "shuffled"]
)
def test_stale_changes_do_not_revert_replica_updates_or_deletes(
    feed, table, checkpoint, order
):
    for index in order:
        feed.send(*BATCHES[index])
    replica = run_with_restarts(
        lambda: jobs.maintain_replica(feed.topic, table("t"), checkpoint)
    )
    assert rows(replica, "row_id", "row_name", "lsn") == [
        (1, "second", 3),
        (3, "reborn", 6),
    ]


def test_updates_are_logged_exactly_once_and_idle_run_writes_nothing(
    feed, table, checkpoint
):
    changelog = table("changelog")

    def run_job():
        jobs.log_updates(feed.topic, changelog, checkpoint, NOW)

    run_job()
    assert rows(changelog.read()) == []
    feed.send(*BATCHES[1])
    feed.send({"op": "u"})
    run_with_restarts(run_job)
    version = changelog.version()
    run_job()
    assert changelog.version() == version
    logged = rows(changelog.read(), "msg_offset", "row_id", "row_name", "created_at")
    assert logged == [(0, 1, "second", NOW), (3, 0, "", NOW)]


def test_classification_resumes_from_checkpoint(feed, table, checkpoint):
    for batch in BATCHES[:2]:
        feed.send(*batch)
        jobs.store_classified_changes(feed.topic, table("t"), checkpoint)
    change_kinds = rows(table("t").read(), "msg_offset", "change_kind")
    assert change_kinds == [(0, "insert"), (1, "insert"), (3, "update"), (4, "delete")]
