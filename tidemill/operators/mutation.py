"""Update and delete operators that return a table's next version, plus change auditing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import join_versions


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows where ``condition`` is true, evaluating all assignments against the old values.

    Columns that do not exist yet are added, and are null on non-matching rows.
    """
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(
                F.col(name) if name in df.columns else None
            )
            for name, value in assignments.items()
        }
    )


def update_first(
    df: DataFrame, condition: Column, key: list[str], assignments: Mapping[str, Column]
) -> DataFrame:
    """Update only the matching row with the smallest ``key``, which must be unique and non-null."""
    first_key_df = df.filter(condition).select(*key).orderBy(*key).limit(1)
    marked_df = df.join(
        F.broadcast(first_key_df.withColumn("_first", F.lit(True))), key, "left"
    )
    marked_df = marked_df.select(*df.columns, "_first")
    return update_where(marked_df, F.col("_first"), assignments).drop("_first")


def delete_where(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Return the retained and the deleted rows. Rows where the condition is null are retained."""
    return df.filter(~condition | condition.isNull()), df.filter(condition)


def audit_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, field_labels: Mapping[str, str]
) -> DataFrame:
    """Return one audit row per changed field, for rows present in both versions of a table.

    ``field_labels`` maps each audited column to its label in ``field_changed``. ``old_value`` and
    ``new_value`` are strings. Values are compared with null-safe equality.
    """
    value_pairs = {
        label: (F.col("old")[name], F.col("new")[name])
        for name, label in field_labels.items()
    }
    return _changed_fields(join_versions(old_df, new_df, key), key, value_pairs)


def audited_update(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    key: str,
    field_labels: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the updated table and its :func:`audit_changes` rows, computed without a join."""
    value_pairs = {
        label: (F.col(name), assignments.get(name, F.col(name)))
        for name, label in field_labels.items()
    }
    changes_df = _changed_fields(df.filter(condition), key, value_pairs)
    return update_where(df, condition, assignments), changes_df


def _changed_fields(
    df: DataFrame, key: str, value_pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    comparisons = [
        F.struct(
            F.lit(label).alias("field_changed"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
            old.eqNullSafe(new).alias("_same"),
        )
        for label, (old, new) in value_pairs.items()
    ]
    return (
        df.select(key, F.inline(F.array(*comparisons)))
        .filter(~F.col("_same"))
        .drop("_same")
    )
