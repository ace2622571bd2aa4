"""Parallel JDBC reads and writes for relational database tables."""

import os
import re
import uuid
from contextlib import closing
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import configure

DATABASE_SETTING = "spark.tidemill.jdbcUrl"

# Environment variables that hold the database credentials, keyed by connection property.
CREDENTIAL_VARIABLES = {
    "user": "TIDEMILL_JDBC_USER",
    "password": "TIDEMILL_JDBC_PASSWORD",
}

_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC client for ``url`` that opens at most ``connections`` concurrent connections.

    The database must support ANSI SQL double-quoted identifiers.
    """

    spark: SparkSession
    url: str
    connections: int = 8

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows atomically, creating the table if it does not exist.

        A task that fails just after committing is retried and writes duplicate rows. Tasks
        therefore write to a staging table, and a single INSERT copies one attempt per task.
        """
        self._write(df.limit(0), table)
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        tagged_df = _with_task_attempt(df.coalesce(self.connections))
        self._write(tagged_df.limit(0), staging_table)
        try:
            self._write(tagged_df, staging_table)
            query = f'SELECT MAX("task_attempt") AS latest FROM {staging_table} GROUP BY "task_no"'
            latest_attempt_ids = ", ".join(
                str(row[0]) for row in self.read_query(query).collect()
            )
            columns = ", ".join(map(_quote_identifier, df.columns))
            if latest_attempt_ids:
                self._execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                    f' WHERE "task_attempt" IN ({latest_attempt_ids})'
                )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table. Filters on the result are pushed down to the database.

        ``split_by`` is an integer column used to range-partition the read across connections.
        """
        options = {}
        if split_by:
            column = _quote_identifier(split_by)
            bounds_query = (
                f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
            )
            lower_bound, upper_bound = self.read_query(bounds_query).first()
            if lower_bound is not None:
                options = {
                    "partitionColumn": split_by,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": self.connections,
                }
        reader = configure(self.spark).read.options(
            fetchsize=_JDBC_BATCH_SIZE, **options
        )
        return reader.jdbc(self.url, table, properties=_get_credentials())

    def read_query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect."""
        return self.read_table(f"({query}) scanned", split_by)

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.option("batchsize", _JDBC_BATCH_SIZE)
        writer.jdbc(self.url, table, mode="append", properties=_get_credentials())

    def _execute(self, statement: str) -> None:
        """Execute a DDL or DML statement, which Spark's JDBC reader and writer cannot run."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(_get_credentials())
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)


def scratch_table(spark: SparkSession, prefix: str) -> tuple[Database, str]:
    """Return the database configured by ``spark.tidemill.jdbcUrl`` and a unique table name.

    Defaults to the embedded Derby database bundled with Spark. It is only accessible in-process,
    so the setting is required outside local mode, where executors run in separate processes.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    if not url:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {DATABASE_SETTING} to a database that all executors can reach"
            )
        url = "jdbc:derby:memory:tidemill;create=true"
    return Database(spark, url), f"{prefix}_{uuid.uuid4().hex[:12]}"


def _with_task_attempt(df: DataFrame) -> DataFrame:
    """Add each row's partition ID (``task_no``) and task attempt ID (``task_attempt``)."""

    @F.pandas_udf("bigint")
    def get_attempt_id(partition_ids: pd.Series) -> pd.Series:
        return pd.Series(TaskContext.get().taskAttemptId(), index=partition_ids.index)

    tagged_df = df.withColumn("task_no", F.spark_partition_id())
    return tagged_df.withColumn("task_attempt", get_attempt_id("task_no"))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _get_credentials() -> dict[str, str]:
    return {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
