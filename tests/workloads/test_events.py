import json
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import NOW, write_stream_batch, ordered_rows, rows, run_with_restarts
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import from_rows
from tidemill.workloads.events import jobs
from tidemill.workloads.events.lifecycle import build_archive_report
from tidemill.workloads.events.retention import compute_cohort_retention
from tidemill.workloads.events.rollup import (
    merge_states,
    finalize_rollup,
    build_rollup_state,
)


def event(user, days_ago, points=1, kind="view", registered_days_ago=100):
    event_time = NOW - timedelta(days=days_ago)
    user_info = {"registration_date": NOW - timedelta(days=registered_days_ago)}
    return 0, user, kind, points, event_time, user_info, "", event_time


def create_events_df(spark, records):
    return from_rows(spark, records, SCHEMAS["user_events"])


def expected_daily_metrics(records):
    groups = defaultdict(list)
    for _, user, kind, points, event_time, *_ in records:
        groups[event_time.date(), kind].append((user, points))
    return sorted(
        (
            *key,
            len({user for user, _ in group}),
            sum(points for _, points in group),
            len(group),
        )
        for key, group in groups.items()
    )


def read_report(folder: Path) -> dict:
    (file,) = folder.rglob("*.json")
    return json.loads(file.read_text())


USER_IDS = st.integers(-70, 70) | st.integers(-(2**63), 2**63 - 1)
EVENTS = st.builds(
    event,
    USER_IDS,
    st.integers(0, 1),
    st.integers(0, 2**32 - 1),
    st.sampled_from(["", "view"]),
)


@given(st.lists(EVENTS, min_size=60), st.lists(EVENTS, min_size=60))
def test_merged_partial_states_match_full_aggregation(spark, first, second):
    states = build_rollup_state(create_events_df(spark, first)).union(
        build_rollup_state(create_events_df(spark, second))
    )
    assert rows(finalize_rollup(merge_states(states))) == expected_daily_metrics(
        first + second
    )


@pytest.mark.usefixtures("eager_compaction")
def test_rollup_counts_each_batch_exactly_once_across_restarts(
    spark, table, tmp_path, checkpoint
):
    batches = [
        [event(1, 0, 5), event(2, 0)],
        [event(1, 0, 5)],
        [event(1, 9), event(65, 0)],
    ]
    for batch in batches:
        write_stream_batch(create_events_df(spark, batch).toArrow(), tmp_path / "in")
    source = str(tmp_path / "in")
    states = table("states")
    run_with_restarts(
        lambda: jobs.maintain_rollup(source, states, checkpoint, files_per_batch=1)
    )
    assert rows(finalize_rollup(states.read())) == expected_daily_metrics(
        sum(batches, [])
    )
    assert states.superseded_folders()


def test_retention_counts_days_one_to_seven_and_rounds_half_to_even(spark):
    first_visits = [event(user, 20) for user in range(32)]
    later_visits = [event(0, 19.9), event(1, 13), event(1, 14), event(2, 12)]
    retention = compute_cohort_retention(
        create_events_df(spark, first_visits + later_visits)
    )
    assert rows(retention) == [((NOW - timedelta(days=20)).date(), 32, 1, 3.12)]


def test_report_periods_are_configurable(spark):
    events = create_events_df(
        spark, [event(1, 1), event(1, 11), event(2, 11), event(1, 30)]
    )
    monthly = jobs.report_rollup(build_rollup_state(events), monthly=True)
    assert ordered_rows(monthly, "unique_users", "total_actions") == [(1, 1), (2, 3)]
    retention = jobs.report_retention(events, first_day=8, last_day=30)
    assert ordered_rows(retention, "retention_30d_percent") == [(100.0,), (0.0,)]


def test_monitoring_supports_arbitrary_schemas(spark, table, tmp_path):
    orders = [(1, NOW - timedelta(days=1)), (2, NOW - timedelta(days=1)), (1, NOW)]
    orders = from_rows(spark, orders, "order_id int, placed timestamp")
    jobs.monitor_table(orders, str(tmp_path), "placed", ["order_id"])
    assert rows(table("daily_volume").read(), "row_count", "count_change") == [
        (1, -1),
        (2, None),
    ]
    assert rows(table("duplicate_keys").read()) == [(1, 2)]


def test_load_is_partitioned_by_month_sorted_and_idempotent(spark, table):
    events = create_events_df(
        spark, [event(user, days) for days in (1, 30, 2, 31) for user in (2, 1)]
    )
    jobs.load_by_month(events.limit(1), table("t"))
    jobs.load_by_month(events.coalesce(1), table("t"), replace=True)
    for _ in range(2):
        jobs.load_by_month(events.coalesce(1), table("t"), run_id="monday")
    assert rows(table("t").read().groupBy("event_month").count()) == [
        (202505, 8),
        (202506, 8),
    ]
    files = list(Path(table("t").path).glob("*monday/event_month=*/*.parquet"))
    assert len(files) == 2
    for file in files:
        sort_keys = [
            (row["event_time"], row["user_id"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_aggregates_are_retained_after_events_expire_and_expiry_is_idempotent(
    spark, table
):
    records = [event(1, days) for days in (-1, 29.9, 30, 179, 180)]
    raw, states = table("raw"), table("states")
    raw.append(create_events_df(spark, records))
    states.append(build_rollup_state(raw.read()))
    for _ in range(2):
        jobs.expire_events(raw, states, NOW)
        assert (raw.version(), states.version()) == (2, 2)
    assert raw.read().count() == 2
    assert rows(finalize_rollup(states.read())) == expected_daily_metrics(records[:4])


def test_archival_does_not_lose_or_duplicate_events_across_restarts(
    spark, table, tmp_path
):
    inactive = [event(1, 20), event(1, 20), event(1, 40), event(4, 15)]
    retained = [event(2, 40), event(2, 14), event(3, 20, registered_days_ago=30)]
    events = table("events")
    archive = table("archive")
    reports = tmp_path / "reports"
    events.append(create_events_df(spark, inactive + retained))

    run_with_restarts(
        lambda: jobs.archive_inactive_users(events, archive, str(reports), NOW)
    )
    assert rows(archive.read(), "user_id") == [(1,), (1,), (1,), (4,)]
    assert rows(events.read(), "user_id") == [(2,), (2,), (3,)]
    assert rows(table("reports/2025-06-17").read()) == [("2025-06-17", 1, 1, 2, [1, 4])]


def test_daily_archive_report_includes_users_from_all_runs(spark, table, tmp_path):
    events = table("events")
    archive = table("archive")
    reports = str(tmp_path / "reports")
    events.append(create_events_df(spark, [event(1, 20), event(2, 10), event(3, 0)]))
    for idle_days in (14, 7, 7):
        jobs.archive_inactive_users(events, archive, reports, NOW, idle_days=idle_days)
    assert rows(table("reports/2025-06-17").read()) == [("2025-06-17", 1, 1, 2, [1, 2])]
    assert rows(archive.read(), "user_id") == [(1,), (2,)]
    assert events.version() == 3


def test_archival_without_inactive_users_writes_empty_report_and_skips_rewrite(
    spark, table, tmp_path
):
    table("events").append(create_events_df(spark, [event(1, 0)]))
    jobs.archive_inactive_users(
        table("events"), table("archive"), str(tmp_path / "reports"), NOW
    )
    assert read_report(tmp_path / "reports" / "2025-06-17") == {
        "date": "2025-06-17",
        "page_no": 1,
        "page_count": 1,
        "archived_users_count": 0,
        "archived_user_ids": [],
    }
    assert (
        table("events").read().count() == 1 and not table("events").superseded_folders()
    )


@pytest.mark.parametrize("count", [1, 30, 31, 100])
def test_archive_report_paginates_consistently_across_user_counts(spark, count):
    users = spark.range(count).toDF("user_id").repartition(3)
    pages = [list(range(count))[start : start + 30] for start in range(0, count, 30)]
    assert rows(build_archive_report(users, NOW.date(), page_size=30)) == [
        ("2025-06-17", page_no, len(pages), count, page)
        for page_no, page in enumerate(pages, 1)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_unsorted_input_produces_few_files_per_partition(spark, table):
    events = create_events_df(spark, [event(user, user % 240) for user in range(2_400)])
    jobs.load_by_month(events.repartition(20), table("t"))
    files_per_month = Counter(
        file.parent.name for file in Path(table("t").path).rglob("*.parquet")
    )
    assert len(files_per_month) == 9 and max(files_per_month.values()) <= 3


def test_expiry_rewrites_only_cutoff_month_partition(spark, table):
    raw, states = table("raw"), table("states")
    for user in (1, 2):
        jobs.load_by_month(
            create_events_df(spark, [event(user, age) for age in (1, 29, 30, 60)]), raw
        )
    states.append(build_rollup_state(raw.read()))
    existing_files = set(Path(raw.path).rglob("*.parquet"))
    for _ in range(2):
        jobs.expire_events(raw, states, NOW)

    new_files = set(Path(raw.path).rglob("*.parquet")) - existing_files
    assert {file.parent.name for file in new_files} == {
        "event_month=202505"
    } and raw.version() == 3
    assert rows(raw.read(), "event_month") == [(202505,)] * 2 + [(202506,)] * 2
    superseded = sorted(folder[-6:] for folder in raw.superseded_folders())
    assert superseded == ["202504"] * 2 + ["202505"] * 2 and raw.read(2).count() == 8
    jobs.load_by_month(create_events_df(spark, [event(3, 60)]), raw)
    assert rows(raw.read().filter("event_month = 202504"), "user_id") == [(3,)]
