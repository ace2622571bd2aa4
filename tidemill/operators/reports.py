"""Reshape small results into report tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.rows import top_k


def count_by(df: DataFrame, label: Column | str) -> DataFrame:
    """Return a frequency table of ``label`` and ``amount``. Null counts as a separate label."""
    label = F.col(label) if isinstance(label, str) else label
    return df.groupBy(label.alias("label")).agg(F.count("*").alias("amount"))


def top_labels(totals_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` labels by ``amount``, breaking ties by label ascending, nulls last."""
    return top_k(totals_df, k, [F.desc_nulls_last("amount"), F.asc_nulls_last("label")])


def most_frequent(totals_df: DataFrame) -> DataFrame:
    """Return the label with the highest ``amount``, breaking ties by label descending."""
    return top_k(totals_df, 1, [F.desc("amount"), F.desc("label")])


def unpivot_summary(summary_df: DataFrame, data_type: str) -> DataFrame:
    """Unpivot a single-row summary into one row of ``label`` and ``amount`` per column."""
    cast_df = summary_df.select(
        *(F.col(name).cast(data_type) for name in summary_df.columns)
    )
    return cast_df.unpivot([], summary_df.columns, "label", "amount")


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_col: str = "report"
) -> DataFrame:
    """Union DataFrames by name, adding a leading label column. Missing columns are null."""
    return _union(
        [
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ]
    )


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine single-row summaries with different columns into one row, without a join."""
    union_df = _union(summary_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def pivot_counts(
    df: DataFrame,
    row_key: str,
    pivot_col: str,
    values: Sequence[str],
    count_expr: Column,
) -> DataFrame:
    """Pivot counts of non-null ``count_expr`` values in one shuffle. Cells with no rows are null."""
    non_null_flag = count_expr.isNotNull().cast("int")
    cells = [
        F.sum(F.when(F.col(pivot_col) == value, non_null_flag)).alias(value)
        for value in values
    ]
    return df.groupBy(row_key).agg(*cells)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
