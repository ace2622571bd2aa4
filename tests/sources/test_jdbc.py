"""Test JDBC reads and writes against a Derby database embedded in the test JVM."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tidemill.plans.inspection import summarize_plan
from tidemill.sources.formats import from_rows
from tidemill.sources.jdbc import Database, scratch_table

IDS = [(-(2**63),), (0,), (5,), (2**63 - 1,), (None,)]


@pytest.fixture(scope="module")
def numbers(spark):
    database, table_name = scratch_table(spark, "numbers")
    database.append(from_rows(spark, IDS[:2], "id bigint"), table_name)
    database.append(from_rows(spark, IDS[2:], "id bigint"), table_name)
    return database, table_name


def test_partitioned_read_returns_each_row_exactly_once(numbers):
    database, table_name = numbers
    df = database.read_table(table_name, split_by="id")
    assert rows(df) == IDS
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_filters_are_pushed_down(numbers):
    database, table_name = numbers
    (filters,) = summarize_plan(
        database.read_table(table_name).filter("id > 1")
    ).pushed_filters
    assert "GreaterThan(id,1)" in filters


def test_append_inserts_rows_exactly_once_when_tasks_commit_twice(spark):
    original_write = Database._write

    def write_twice(database, df, table):
        original_write(database, df, table)
        original_write(database, df, table)

    database, table_name = scratch_table(spark, "retried")
    duplicates_df = spark.range(60, numPartitions=20).select(
        (F.col("id") % 7).alias("id")
    )
    with mock.patch.object(Database, "_write", write_twice):
        database.append(duplicates_df, table_name)
    assert rows(database.read_table(table_name)) == rows(duplicates_df)


def test_failed_append_inserts_no_rows_and_drops_staging_table(spark):
    database, table_name = scratch_table(spark, "failed")
    fail_on_last_row = F.when(F.col("id") == 59, F.raise_error("bad row")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="bad row"):
        database.append(
            spark.range(60).select(fail_on_last_row.alias("id")), table_name
        )
    assert rows(database.read_table(table_name)) == []
    query = f"SELECT tablename FROM sys.systables WHERE tablename LIKE '{table_name.upper()}%'"
    assert rows(database.read_query(query)) == [(table_name.upper(),)]
