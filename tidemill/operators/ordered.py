"""Scalable window functions for skewed or unpartitioned windows.

A Spark window sorts each group in a single task. These operators count the rows per group first,
and use a standard window only for groups that are not hot. A hot group is sorted in parallel and
split into consecutive slices. The window then runs within each slice, and one summary row per slice
carries state across slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.functions.numbers import exact_add
from tidemill.operators.rows import SortKeys
from tidemill.operators.skew import build_hot_key_marker
from tidemill.plans.workspace import materialize

# Each entry pairs an aggregate function with a null-safe merge of two partial aggregates.
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def block_id(position: Column | str) -> Column:
    """Map a unique integer position to a slice ID, using blocks of 8,192 consecutive values."""
    return F.shiftright(position, 13)


def with_previous(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: SortKeys,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``; null on the first row of a group."""

    def lag_by_slice(sliced_df: DataFrame) -> DataFrame:
        carry_df = (
            sliced_df.groupBy("_slice")
            .agg(F.max_by(value_col, "_row").alias("_last"))
            .select(
                "_slice",
                F.lag("_last")
                .over(_cross_slice_window(partition_by))
                .alias("_carried"),
            )
        )
        slice_window = _within_slice_window(["_row"])
        boundary_value = F.when(
            F.row_number().over(slice_window) == 1, F.col("_carried")
        )
        previous_value = boundary_value.otherwise(F.lag(value_col).over(slice_window))
        return sliced_df.join(carry_df, "_slice").withColumn(output_col, previous_value)

    return _apply_skew_aware_window(
        df, output_col, F.lag(value_col).over, lag_by_slice, order_by, partition_by
    )


def lag_delta(
    df: DataFrame, value_col: str, order_by: SortKeys, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the previous row's value as ``previous`` and the exact difference as ``change``."""
    lagged_df = with_previous(df, "previous", value_col, order_by, partition_by)
    return lagged_df.withColumn(
        "change", exact_add(F.col(value_col), -F.col("previous"))
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_name: Literal["sum", "min", "max"],
    value: Column,
    order_by: SortKeys,
    partition_by: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a running aggregate of non-null values, from the group's first row to the current row.

    Pass ``slice_by`` to skip hot key detection and the global sort. It must be non-decreasing in
    the sort order and have few rows per value, such as the :func:`block_id` of an offset.
    """
    aggregate, combine = _AGGREGATES[agg_name]

    def aggregate_over(window: WindowSpec) -> Column:
        return aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def aggregate_by_slice(sliced_df: DataFrame) -> DataFrame:
        preceding_slices = _cross_slice_window(partition_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_df = (
            sliced_df.groupBy("_slice")
            .agg(aggregate(value).alias("_total"))
            .select(
                "_slice", aggregate("_total").over(preceding_slices).alias("_carried")
            )
        )
        return (
            sliced_df.withColumn(
                output_col, aggregate_over(_within_slice_window(order_by))
            )
            .join(carry_df, "_slice")
            .withColumn(output_col, combine(F.col("_carried"), F.col(output_col)))
        )

    if slice_by is not None:
        return aggregate_by_slice(_with_slice(df, partition_by, slice_by)).select(
            *df.columns, output_col
        )
    return _apply_skew_aware_window(
        df, output_col, aggregate_over, aggregate_by_slice, order_by, partition_by
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: SortKeys, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, as a bigint."""
    return with_running_aggregate(
        df, output_col, "sum", F.lit(1), order_by, partition_by
    )


def rank_by(
    df: DataFrame,
    output_col: str,
    value_col: str,
    spread_by: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rank by ``value_col`` descending, nulls last, as a bigint. Ties share a rank and leave a gap.

    ``spread_by`` names a column whose values differ between rows. It does not affect the ranks, but
    lets a very large set of tied rows span several slices.
    """
    descending = F.col(value_col).desc_nulls_last()

    def rank_over(window: WindowSpec) -> Column:
        return F.rank().over(window.orderBy(descending)).cast("bigint")

    def rank_by_slice(sliced_df: DataFrame) -> DataFrame:
        sliced_df = sliced_df.withColumn(
            "_rank", rank_over(Window.partitionBy("_slice"))
        )
        boundary_tie_rank = F.when(
            F.col(value_col).eqNullSafe(F.col("_open_value")), F.col("_open_rank")
        )
        overall_rank = F.coalesce(boundary_tie_rank, F.col("_before") + F.col("_rank"))
        carry_df = _get_slice_boundary_ranks(sliced_df, value_col, partition_by)
        return sliced_df.join(carry_df, "_slice").withColumn(output_col, overall_rank)

    return _apply_skew_aware_window(
        df, output_col, rank_over, rank_by_slice, [descending, spread_by], partition_by
    )


def _apply_skew_aware_window(
    df: DataFrame,
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
    slice_fn: Callable[[DataFrame], DataFrame],
    order_by: SortKeys,
    partition_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` using ``window_fn`` for regular groups and ``slice_fn`` for hot groups.

    ``slice_fn`` receives rows with a ``_slice`` key and a ``_row`` ID that increases in sort order.
    """

    def apply_standard_window(input_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return input_df.withColumn(output_col, window_fn(group_window))

    def apply_sliced_window(input_df: DataFrame) -> DataFrame:
        sorted_df = input_df.orderBy(*partition_by, *order_by)
        numbered_df = materialize(
            sorted_df.withColumn("_row", F.monotonically_increasing_id())
        )
        sliced_df = _with_slice(numbered_df, partition_by, block_id("_row"))
        return slice_fn(sliced_df).select(*df.columns, output_col)

    if not partition_by:
        return apply_sliced_window(df)
    mark_hot_keys = build_hot_key_marker(df, partition_by)
    if mark_hot_keys is None:
        return apply_standard_window(df)
    regular_df, hot_df = (
        mark_hot_keys(df).filter(predicate).drop("_hot")
        for predicate in ("NOT _hot", "_hot")
    )
    return apply_standard_window(regular_df).unionByName(apply_sliced_window(hot_df))


def _get_slice_boundary_ranks(
    sliced_df: DataFrame, value_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return each slice's row offset (``_before``) and the value and rank of the preceding row."""
    cross_slice_window = _cross_slice_window(partition_by)
    tie_window = Window.partitionBy(*_slice_group_columns(partition_by), "_last")
    last_value_rank = F.min(F.col("_before") + F.col("_last_rank")).over(tie_window)
    return (
        sliced_df.groupBy("_slice")
        .agg(
            F.count("*").alias("_rows"),
            F.max("_rank").alias("_last_rank"),
            F.max_by(value_col, "_rank").alias("_last"),
        )
        .withColumn("_before", F.sum("_rows").over(cross_slice_window) - F.col("_rows"))
        .withColumn("_last_rank", last_value_rank)
        .select(
            "_slice",
            "_before",
            F.lag("_last").over(cross_slice_window).alias("_open_value"),
            F.lag("_last_rank").over(cross_slice_window).alias("_open_rank"),
        )
    )


def _with_slice(
    df: DataFrame, partition_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add ``_slice``, a struct of the group keys and slice ID that acts as a null-safe join key."""
    return df.withColumn("_slice", F.struct(*partition_by, slice_by.alias("_position")))


def _slice_group_columns(partition_by: Sequence[str]) -> list[Column]:
    return [F.col("_slice")[name] for name in partition_by]


def _within_slice_window(order_by: SortKeys) -> WindowSpec:
    return Window.partitionBy("_slice").orderBy(*order_by)


def _cross_slice_window(partition_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*_slice_group_columns(partition_by)).orderBy(
        "_slice._position"
    )
