"""Replay a log of update and insert statements against the user table.

Statements apply in order of ``written_at``, then ``write_id``. An update assigns the columns named
in its ``set_columns``, possibly to null, and is a no-op if the user does not exist.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import timestamp_literal
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordered import with_previous, with_row_number

# Maps each audited column to its field name in the audit trail.
AUDITED_FIELDS = {"full_name": "name", "email": "email", "user_role": "role"}

_STATEMENT_ORDER = ("written_at", "write_id")


def apply_statements(users: DataFrame, statements: DataFrame) -> DataFrame:
    """Apply the statements to the user table and add an ``origin`` column.

    The origin is inserted, updated or untouched. Inserted rows get sequential IDs after the
    current maximum, in statement order.
    """
    return _apply_updates(users, statements).unionByName(
        _build_inserted_rows(users, statements)
    )


def build_audit_trail(users: DataFrame, statements: DataFrame) -> DataFrame:
    """Return one audit row per field changed by each update, using null-safe comparison."""
    updates = _filter_updates(statements)
    history = with_previous(
        _explode_assignments(updates),
        "previous",
        "assigned",
        order_by=_STATEMENT_ORDER,
        partition_by=["user_id", "field_changed"],
    )
    matched_users = users.join(updates.select("user_id").distinct(), "user_id")
    field = F.col("field_changed")
    initial_value = F.coalesce(
        *(F.when(field == label, F.col(name)) for name, label in AUDITED_FIELDS.items())
    )
    return (
        lookup_join(
            history,
            matched_users.select("user_id", *AUDITED_FIELDS),
            ["user_id"],
            "inner",
        )
        .select(
            "write_id",
            "user_id",
            F.col("written_at").alias("changed_at"),
            F.col("written_by").alias("changed_by"),
            "field_changed",
            F.nvl2("previous", "previous.value", initial_value).alias("old_value"),
            F.col("assigned.value").alias("new_value"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def filter_changes_by_day(audit: DataFrame, day: date) -> DataFrame:
    """Filter audit rows to one UTC day, using a timestamp range to allow predicate pushdown."""
    day_start = datetime.combine(day, time())
    changed_at = F.col("changed_at")
    return audit.filter(
        (changed_at >= timestamp_literal(day_start))
        & (changed_at < timestamp_literal(day_start + timedelta(days=1)))
    )


def _filter_updates(statements: DataFrame) -> DataFrame:
    return statements.filter(F.col("op") == "update")


def _is_column_assigned(name: str) -> Column:
    return F.array_contains("set_columns", name)


def _explode_assignments(updates: DataFrame) -> DataFrame:
    """Explode each update into one row per assigned field."""
    fields = [
        F.struct(
            F.lit(label).alias("field_changed"),
            # Wrap the value in a struct to distinguish an explicit null from no assignment.
            F.when(
                _is_column_assigned(name), F.struct(F.col(name).alias("value"))
            ).alias("assigned"),
        )
        for name, label in AUDITED_FIELDS.items()
    ]
    exploded = updates.select(
        "user_id", *_STATEMENT_ORDER, "written_by", F.inline(F.array(*fields))
    )
    return exploded.filter(F.col("assigned").isNotNull())


def _apply_updates(users: DataFrame, statements: DataFrame) -> DataFrame:
    latest_assignments = [
        F.max(
            F.when(_is_column_assigned(name), F.struct(*_STATEMENT_ORDER, name))
        ).alias(name)
        for name in AUDITED_FIELDS
    ]
    net_updates = (
        _filter_updates(statements)
        .groupBy("user_id")
        .agg(
            F.struct(*latest_assignments).alias("last"),
            F.max("written_at").alias("written_at"),
        )
    )
    latest = F.col("last")
    return users.join(net_updates, "user_id", "left").select(
        "user_id",
        *(
            F.nvl2(latest[name], latest[name][name], name).alias(name)
            for name in AUDITED_FIELDS
        ),
        F.coalesce("written_at", "updated_at").alias("updated_at"),
        F.nvl2("written_at", F.lit("updated"), F.lit("untouched")).alias("origin"),
    )


def _build_inserted_rows(users: DataFrame, statements: DataFrame) -> DataFrame:
    max_user_id = users.agg(F.max("user_id")).first()[0] or 0
    inserts = statements.filter(F.col("op") == "insert").select(
        *_STATEMENT_ORDER, *AUDITED_FIELDS
    )
    return with_row_number(inserts, "number", _STATEMENT_ORDER).select(
        (F.col("number") + max_user_id).alias("user_id"),
        *AUDITED_FIELDS,
        F.col("written_at").alias("updated_at"),
        F.lit("inserted").alias("origin"),
    )
