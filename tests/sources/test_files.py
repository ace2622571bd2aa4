import gzip

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import rows, write_text_files
from tidemill.plans.workspace import materialize
from tidemill.session import session_settings
from tidemill.sources import file_tasks
from tidemill.sources.formats import from_rows
from tidemill.sources.lines import number_lines, read_lines
from tidemill.sources.named_files import (
    list_files,
    resolve_location,
    move_files,
    read_files,
    s3_options,
    write_files,
)

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


@pytest.mark.usefixtures("either_path")
def test_line_numbers_are_preserved_across_splits_and_batches(spark, tmp_path):
    line_counts = {
        "long.txt": 900,
        "a b+c%20.txt": 3,
        "one.txt": 1,
        "_long": 900,
        ".a": 2,
        "9:00": 300,
    }
    lines = sorted(
        (name, line_no, "я" * (line_no % 7))
        for name, line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    }
    folder = str(tmp_path / "my files")
    with session_settings(spark, small_split_conf):
        assert write_files(from_rows(spark, lines[::-1], LINES_SCHEMA), folder) == len(
            line_counts
        )
        assert rows(number_lines(read_lines(spark, folder))) == lines


def test_line_numbers_are_preserved_when_cluster_is_resized(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 501))
    )
    # The split size is derived from this setting, which defaults to the number of cores.
    min_partitions_key = "spark.sql.files.minPartitionNum"
    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": "1", min_partitions_key: "7"}
    ):
        numbered_df = number_lines(read_lines(spark, str(tmp_path)))
        spark.conf.set(min_partitions_key, "4")
        assert rows(numbered_df) == [
            ("a.txt", line_no, str(line_no)) for line_no in range(1, 501)
        ]


def test_number_lines_distributes_large_file_among_small_files_across_partitions(
    spark, tmp_path
):
    files = {f"{file_no}.txt": ["x"] for file_no in range(150)} | {
        "long.txt": ["x"] * 2_000
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = number_lines(read_lines(spark, write_text_files(tmp_path, files)))
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 2_000 / 3


def test_write_files_concatenates_large_file_parts_in_order(spark, tmp_path):
    lines = [("long", n * 20_000, str(n)) for n in range(-20, 60)]
    assert write_files(from_rows(spark, lines[::-1], LINES_SCHEMA), str(tmp_path)) == 1
    assert (tmp_path / "long").read_text().split() == [text for _, _, text in lines]
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["long"]


@pytest.mark.parametrize("split_bytes", ["1", "3", "1000"])
def test_read_lines_matches_spark_reader_for_unsupported_file_names(
    spark, tmp_path, split_bytes
):
    content = "\ufeffone\r\n\ntwo\rthree\n\r\nя".encode()
    for name in ("plain", "_hidden"):
        (tmp_path / name).write_bytes(content)
    (tmp_path / "at 12:00.gz").write_bytes(gzip.compress(content))

    def collect_lines(name):
        return rows(
            number_lines(read_lines(spark, str(tmp_path / name))),
            "line_no",
            "line_text",
        )

    expected = collect_lines("plain")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_lines("_hidden") == collect_lines("at 12:00.gz") == expected


def test_read_files_does_not_expand_glob_characters_in_file_names(spark, tmp_path):
    names = "copy[1].txt", "copy1.txt", "plain.txt"
    folder = write_text_files(tmp_path, dict.fromkeys(names, ["line"]))
    listing_df = list_files(spark, folder).filter("file_name != 'copy1.txt'")
    assert rows(read_files(listing_df, folder), "file_name") == [
        ("copy[1].txt",),
        ("plain.txt",),
    ]


def test_write_and_move_preserve_existing_files(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    write_files(from_rows(spark, [["taken", 1, "old"]], LINES_SCHEMA), str(target))
    new_df = from_rows(spark, [["taken", 1, "new"], ["free", 1, "new"]], LINES_SCHEMA)
    write_files(new_df, str(source))

    assert write_files(new_df.filter("file_name = 'taken'"), str(target)) == 0
    (source / "changed").write_text("first")
    listing_df = materialize(list_files(spark, str(source)))
    (source / "changed").write_text("second")
    assert move_files(listing_df, str(source), str(target)) == 1
    assert move_files(listing_df, str(source), str(target)) == 0
    assert (target / "taken").read_text() == "old\n"
    assert (source / "taken").read_text() == (target / "free").read_text() == "new\n"


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a file name"):
        write_files(
            from_rows(spark, [["../outside", 1, ""]], LINES_SCHEMA),
            str(tmp_path / "in"),
        )


def test_list_files_includes_empty_and_hidden_files_but_excludes_metadata_files(
    spark, tmp_path
):
    for name in ("empty", "_notes", "_SUCCESS", ".empty.crc"):
        (tmp_path / name).touch()
    (tmp_path / "folder").mkdir()
    listing_df = list_files(spark, str(tmp_path))
    assert rows(listing_df, "file_name", "size_bytes") == [("_notes", 0), ("empty", 0)]
    assert not rows(list_files(spark, str(tmp_path / "missing")))


def test_listing_limits_batch_size_and_fetches_metadata_in_parallel(
    spark, tmp_path, monkeypatch
):
    folder = write_text_files(tmp_path, {str(file_no): [] for file_no in range(250)})
    monkeypatch.setattr(file_tasks, "_FILES_AT_ONCE", 100)
    assert [
        *map(len, file_tasks.list_names(resolve_location(spark, folder), iter([])))
    ] == [100, 100, 50]
    num_partitions = (
        list_files(spark, folder).select(F.spark_partition_id()).distinct().count()
    )
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 8)


def test_swap_folders_is_idempotent(spark, tmp_path):
    (tmp_path / "staged").mkdir()
    write_text_files(tmp_path / "out", {"old": []})
    write_text_files(tmp_path / "staged" / "out", {"new": []})
    batches = [pa.record_batch({"folder_name": ["out"]})] * 2
    list(
        file_tasks.swap_folders(
            resolve_location(spark, str(tmp_path)), "staged", "retired", iter(batches)
        )
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["new"]
    assert (tmp_path / "retired" / "out" / "old").exists()


def test_s3_options_are_derived_from_spark_s3a_config():
    # These hosts and credentials are dummy values.
    conf = {
        "fs.s3a.endpoint": "general.example",
        "fs.s3a.bucket.drops.endpoint": "drops.example:9000",
        "fs.s3a.endpoint.region": "north",
        "fs.s3a.access.key": "someone",
        "fs.s3a.secret.key": "invented",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    options = s3_options("s3a://drops/in", conf.get)
    assert options == {
        "endpoint_override": "drops.example:9000",
        "region": "north",
        "access_key": "someone",
        "secret_key": "invented",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert (
        s3_options("s3a://other/in", conf.get)["endpoint_override"] == "general.example"
    )
    assert s3_options("hdfs://drops/in", conf.get) == {}
    location = file_tasks.Location("s3a://drops/my%20files", options)
    filesystem, folder = location.open()
    assert (filesystem.region, folder) == ("north", "drops/my files")
    assert "invented" not in repr(location)
