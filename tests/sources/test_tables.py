from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tidemill.sources import tables
from tidemill.sources.folders import MarkerFolder
from tidemill.sources.tables import Layout, StoredTable, read_table


def ids(df):
    return [value for (value,) in rows(df, "id")]


def test_new_table_is_empty_and_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table("t").read()
    table("t").create("id bigint")
    assert (
        table("t").read().dtypes == [("id", "bigint")] and ids(table("t").read()) == []
    )


def test_labeled_append_is_idempotent_even_after_replace(spark, table):
    table("t").append(spark.range(2), "first")
    table("t").append(spark.range(9), "first")
    table("t").replace(table("t").read().filter("id = 1"))
    table("t").append(spark.range(9), "first")
    assert ids(table("t").read()) == [1]


def test_previous_versions_remain_readable(spark, table):
    table("t").append(spark.range(2))
    old_df = table("t").read()
    table("t").replace(spark.range(5, 6), "next")
    assert (
        ids(old_df)
        == ids(table("t").read(1))
        == ids(table("t").read_before("next"))
        == [0, 1]
    )
    (superseded_folder,) = table("t").superseded_folders()
    assert ids(spark.read.parquet(superseded_folder)) == [0, 1]


def test_write_without_commit_marker_is_not_visible(spark, table):
    table("t").append(spark.range(1))
    with mock.patch.object(MarkerFolder, "add", side_effect=OSError), pytest.raises(
        OSError
    ):
        table("t").append(spark.range(1, 3), "batch")
    assert ids(table("t").read()) == [0]
    table("t").append(spark.range(1, 3), "batch")
    assert ids(table("t").read()) == [0, 1, 2]


def test_replace_preserves_concurrent_appends(spark, table):
    table("t").append(spark.range(2))
    doubled_df = table("t").read().select((F.col("id") * 2).alias("id"))
    table("t").append(spark.range(7, 8))
    table("t").replace(doubled_df, version=1)
    assert ids(table("t").read()) == [0, 2, 7]
    with pytest.raises(ValueError, match="replaced already"):
        table("t").replace(doubled_df, version=1)


def test_initial_rows_are_included_until_replaced(spark, tmp_path):
    seeded_table = StoredTable(spark, str(tmp_path / "t"), initial=spark.range(1))
    seeded_table.append(spark.range(1, 2))
    assert ids(seeded_table.read()) == [0, 1]
    seeded_table.replace(spark.range(5, 6), version=0)
    assert ids(seeded_table.read()) == [1, 5]


def test_append_inherits_partitioning_and_enforces_schema(spark, table):
    df = spark.range(4).select((F.col("id") % 2).cast("string").alias("part"), "id")
    table("t").append(df, layout=Layout(partition_by=["part"]))
    table("t").append(df)
    assert len(list(Path(table("t").path).glob("tidemill_commit=*/part=1"))) == 2
    assert rows(table("t").read()) == rows(df.union(df))
    with pytest.raises(ValueError, match="holds"):
        table("t").append(spark.range(1))


def test_compaction_runs_only_above_commit_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_COMMITS", 2)
    row_counts = []
    for _ in range(3):
        table("t").append(spark.range(1))
        table("t").compact(lambda df: df.distinct())
        row_counts.append(table("t").read().count())
    assert row_counts == [1, 2, 1]


def test_ids_increase_monotonically_across_empty_batch(spark, table):
    for batch_df in (spark.range(50), spark.range(0), spark.range(50, 100)):
        table("t").append_numbered(batch_df, id_column="number")
    records = rows(table("t").read())
    assert len(dict(records)) == 100 and [value for _, value in records] == list(
        range(100)
    )


def test_commit_folder_names_do_not_shadow_user_column(spark, table):
    table("t").append(spark.range(1).withColumn("commit", F.lit("mine")))
    assert rows(table("t").read()) == [(0, "mine")]


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table("t").append(spark.range(1), "../other")


def test_read_table_supports_plain_parquet(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    assert ids(read_table(spark, str(tmp_path / "plain"))) == [0, 1]


@pytest.mark.usefixtures("eager_compaction")
def test_recent_commits_are_compacted_in_tiers(spark, table):
    stored_table, compacted_ids = table("t"), []

    def merge(df):
        compacted_ids.append(ids(df))
        return df

    for n in range(10):
        stored_table.append(spark.range(n, n + 1, numPartitions=1))
        stored_table.compact_recent(merge)
    assert compacted_ids == [[0, 1, 2], [3, 4, 5], [6, 7, 8], list(range(9))]
    assert ids(stored_table.read()) == list(range(10))
