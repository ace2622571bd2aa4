"""Named queries over the user table and its statement log."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import timestamp_literal
from tidemill.operators.mutation import audit_changes
from tidemill.operators.reports import union_with_label
from tidemill.plans.concurrent import run_concurrently
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import AS_OF, load
from tidemill.sources.jdbc import scratch_table
from tidemill.sources.tables import StoredTable, write_table
from tidemill.workloads.users.statements import (
    AUDITED_FIELDS,
    apply_statements,
    build_audit_trail,
)


def users_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net field-level changes to the user table after applying all logged statements."""
    before = load(spark, data_dir, "app_users")
    after = apply_statements(before, load(spark, data_dir, "user_writes"))
    return audit_changes(before, after, "user_id", AUDITED_FIELDS)


def _create_user_table(spark: SparkSession, data_dir: str) -> StoredTable:
    users = load(spark, data_dir, "app_users")
    return StoredTable(spark, new_work_folder(spark, "users"), initial=users)
