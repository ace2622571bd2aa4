from datetime import date
from math import nan

import pyarrow.parquet as pq
import pytest

from tests.support import NOW, rows, run_with_restarts
from tidemill.sources.formats import from_rows
from tidemill.sources.topics import FolderTopic
from tidemill.workloads.imports import jobs


def marker(row_count, table="shop.sales", import_date="2025-06-17"):
    return {
        "type": "import_end",
        "table": table,
        "import_date": import_date,
        "row_count": row_count,
    }


@pytest.mark.usefixtures("eager_compaction")
def test_records_are_buffered_until_marker_and_loaded_once_across_restarts(
    feed, table, checkpoint
):
    sales, ledger = table("sales"), table("ledger")

    def run_job():
        jobs.load_marked_imports(feed.topic, sales, ledger, checkpoint, NOW)

    feed.send({"id": 1})
    feed.send({"id": 9}, partition=1)
    feed.send({"id": 2})
    run_job()
    assert rows(sales.read()) == rows(ledger.read()) == []

    feed.send(marker(2), marker(1), {"id": 3})
    feed.send(marker(1), {"id": 4})
    run_with_restarts(run_job)
    assert rows(sales.read(), "sale_id", "marker_offset") == [(1, 2), (2, 2), (3, 5)]
    entries = rows(ledger.read(), "marker_offset", "actual_rows", "counts_match")
    assert entries == [(2, 2, True), (3, 0, False), (5, 1, True)]

    jobs.rebuild_ledger(feed.topic, table("rebuilt"), NOW)
    assert rows(table("rebuilt").read()) == rows(ledger.read())


def test_freshness_check_requires_same_day_import(feed, table):
    import_dates = {"a": "2025-06-16", "b": "2025-06-17", "c": "2025-06-18"}
    feed.send(
        *(marker(0, name, day) for name, day in import_dates.items()),
        marker(0, "b", "2025-06-01")
    )
    jobs.rebuild_ledger(feed.topic, table("ledger"), NOW)
    jobs.check_freshness(
        table("ledger").read(), table("alerts"), date(2025, 6, 17), ["b", "d"]
    )
    assert rows(table("alerts").read(), "table_name") == [("a",), ("c",), ("d",)]


def test_sales_are_written_once_per_transfer_to_sorted_files(
    spark, table, tmp_path, checkpoint
):
    day = date(2025, 6, 1)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    sent = [(day, 10, 'a "б"', 0.1, None)] * 2 + [
        (day, 9, "", 1e-9, " "),
        (None, 8, None, nan, ""),
    ]
    schema = (
        "import_date date, sale_id bigint, product string, amount double, region string"
    )
    sales, ledger = table("sales"), table("ledger")
    for _ in range(2):
        jobs.transfer_sales(
            from_rows(spark, sent, schema), topic, sales, ledger, checkpoint, NOW
        )
    stored = rows(sales.read(), "sale_id", "product", "amount", "region")
    assert stored == [(8, None, None, "")] * 2 + [sent[2][1:]] * 2 + [sent[0][1:]] * 4
    columns = "last_import_date", "actual_rows", "counts_match", "import_comment"
    entries = rows(ledger.read(), *columns)
    assert entries[::2] == [
        (day, 3, True, "Import completed"),
        (None, 1, True, "Import completed"),
    ]
    for file in (tmp_path / "sales").rglob("*.parquet"):
        sale_ids = pq.read_table(file)["sale_id"].to_pylist()
        assert sale_ids == sorted(sale_ids)
