"""The malformed files in these tests are synthetic."""

import os
from functools import partial

import pytest

from tests.support import rows, run_with_restarts, write_text_files
from tidemill.workloads.drops import jobs, screening
from tidemill.workloads.drops.screening import HEADER


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("watched", "output", "archive")]


@pytest.fixture
def process(spark, folders):
    return partial(jobs.filter_file_drops, spark, *folders)


def list_output_names(folder):
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith("_")
    )


def read_published_files(tmp_path, name):
    parts = sorted((tmp_path / "output" / f"filtered_{name}").iterdir())
    assert [part.name for part in parts] == [
        f"part-{n:05d}.csv" for n in range(len(parts))
    ]
    return [part.read_text().splitlines() for part in parts]


def test_valid_files_are_published_and_archived_once_across_restarts(
    process, table, tmp_path
):
    valid_lines = [HEADER, "t1,100,A", "t2,100.5,B", "", "t3,NaN,C"]
    write_text_files(
        tmp_path / "watched",
        {"a.csv": valid_lines, "bad.csv": [HEADER, "t,200,A", "t,many,A"]},
    )
    run_with_restarts(process)
    write_text_files(tmp_path / "watched", {"b.csv": [HEADER]})
    process()

    assert list_output_names(tmp_path / "watched") == ["bad.csv"]
    assert list_output_names(tmp_path / "output") == [
        "filtered_a.csv",
        "filtered_b.csv",
    ]
    assert read_published_files(tmp_path, "a.csv") == [[HEADER, "t2,100.5,B"]]
    assert read_published_files(tmp_path, "b.csv") == [[HEADER]]
    (archived,) = (tmp_path / "archive").glob("*/a.csv")
    assert archived.read_text().splitlines() == valid_lines
    log_columns = "file_name", "outcome", "rows_read", "rows_kept", "error"
    assert rows(table("output/_log").read(), *log_columns) == [
        ("a.csv", "processed", 3, 1, None),
        ("b.csv", "processed", 0, 0, None),
        ("bad.csv", "failed", None, None, "line 3: the value is not a number"),
    ]


def test_late_arriving_file_with_old_mtime_is_processed(process, tmp_path):
    write_text_files(tmp_path / "watched", {"new.csv": [HEADER]})
    process()
    write_text_files(tmp_path / "watched", {"old.csv": [HEADER]})
    os.utime(tmp_path / "watched" / "old.csv", (1, 1))
    process()
    assert sorted(path.name for path in tmp_path.glob("archive/*/*")) == [
        "new.csv",
        "old.csv",
    ]


def test_log_records_first_validation_error_per_file(process, table, tmp_path):
    files = {
        "a.csv": ["t,1,A"],
        "b.csv": [HEADER, "", "t,1,A,x", "t,many,A"],
        "c.csv": [HEADER, "t,many,A", "t,1,A,x"],
        "d.csv": [HEADER, HEADER],
    }
    write_text_files(tmp_path / "watched", files)
    process()
    assert rows(table("output/_log").read(), "file_name", "error") == [
        ("a.csv", f"the first line is not {HEADER}"),
        ("b.csv", "line 3: too many fields"),
        ("c.csv", "line 2: the value is not a number"),
        ("d.csv", "line 2: the header comes again"),
    ]


def test_large_source_is_split_into_part_files(process, tmp_path, monkeypatch):
    monkeypatch.setattr(screening, "LINES_PER_PART", 3)
    write_text_files(
        tmp_path / "watched", {"a.csv": [HEADER, *(f"t,{n},A" for n in range(1, 6))]}
    )
    process(limit=1)
    assert read_published_files(tmp_path, "a.csv") == [
        [HEADER, "t,2,A"],
        [HEADER, "t,3,A", "t,4,A", "t,5,A"],
    ]


def test_files_with_unusual_names_are_processed_in_bounded_batches(
    spark, process, folders, tmp_path
):
    names = sorted(
        ["_a.csv", ".a.csv", "2025-06-17T12:00.csv", "a=1 [b] %41+.csv", ".csv"]
    )
    write_text_files(tmp_path / "watched", dict.fromkeys(names, [HEADER, "t,101,A"]))
    process(files_per_batch=3)
    assert len(list_output_names(tmp_path / "archive")) == 2
    assert rows(screening.read_published(spark, folders[1])) == [
        (f"filtered_{name}", "t", 101.0, "A") for name in names
    ]
    status = rows(jobs.report_file_drops(spark, *folders))
    assert status == [(name, "processed", 1, 1, "archive", None) for name in names]


def test_redelivered_file_names_are_validated_independently(
    spark, process, folders, table, tmp_path
):
    def write_and_process(**values):
        files = {
            f"{name}.csv": [HEADER, f"t,{value},A"] for name, value in values.items()
        }
        write_text_files(tmp_path / "watched", files)
        os.utime(tmp_path / "watched" / "same.csv", (1, 1))
        run_with_restarts(process)

    write_and_process(daily=200, mended="many", spoilt=300, same=400)
    write_and_process(daily=50, mended=500, spoilt="many", same=400)
    process()

    assert read_published_files(tmp_path, "daily.csv") == [[HEADER]]
    assert read_published_files(tmp_path, "mended.csv") == [[HEADER, "t,500,A"]]
    assert read_published_files(tmp_path, "spoilt.csv") == [[HEADER, "t,300,A"]]
    assert table("output/_log").read().count() == 8
    assert len([*tmp_path.glob("archive/*/same.csv")]) == 2
    assert len([*tmp_path.glob("output/_superseded/*/filtered_daily.csv/part-*")]) == 1
    status = jobs.report_file_drops(spark, *folders)
    assert rows(status, "file_name", "outcome", "rows_kept", "source_location") == [
        ("daily.csv", "processed", 0, "archive"),
        ("mended.csv", "processed", 1, "archive"),
        ("same.csv", "processed", 1, "archive"),
        ("spoilt.csv", "failed", None, "incoming"),
    ]


def test_failed_file_redelivered_after_correction_is_revalidated(
    process, table, tmp_path
):
    for value in ("x", "1", "x"):
        write_text_files(tmp_path / "watched", {"a.csv": [HEADER, f"t,{value},A"]})
        os.utime(tmp_path / "watched" / "a.csv", (ord(value),) * 2)
        process()
    log_entries = rows(table("output/_log").read(), "batch", "outcome")
    assert [outcome for _, outcome in log_entries] == ["failed", "processed", "failed"]


def test_status_report_includes_unread_files(spark, process, folders, tmp_path):
    write_text_files(
        tmp_path / "watched",
        {"a.csv": [HEADER], "empty.csv": [], "notes.txt": ["hello"]},
    )
    process()
    write_text_files(tmp_path / "watched", {"new.csv": [HEADER]})
    status = jobs.report_file_drops(spark, *folders)
    assert rows(status, "file_name", "outcome", "source_location") == [
        ("a.csv", "processed", "archive"),
        ("empty.csv", "failed", "incoming"),
        ("new.csv", "waiting", "incoming"),
        ("notes.txt", "ignored", "incoming"),
    ]


def test_inventory_reports_empty_and_missing_files(spark, tmp_path):
    folder = write_text_files(tmp_path / "stock", {"empty": [], "ещё один": ["я"]})
    assert rows(
        jobs.report_file_inventory(spark, folder, ["empty", "lost", "lost"])
    ) == [
        ("empty", True, True, 0),
        ("lost", False, True, None),
        ("ещё один", True, False, 3),
    ]


def test_sums_columns_with_schema_inferred_across_files(spark, tmp_path):
    folder = write_text_files(
        tmp_path / "csv", {"1.csv": ["a,b,c", "1,2,"], "2.csv": ["a,b,c", ",0.5,"]}
    )
    summed = jobs.sum_csv_columns(spark, folder)
    assert summed.dtypes[:2] == [("a", "int"), ("b", "double")]
    assert rows(summed, "total") == [(3.0,), (None,)]
    assert rows(jobs.sum_csv_columns(spark, folder, "a", "c"), "total") == [
        (None,),
        (None,),
    ]
