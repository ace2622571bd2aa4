"""Data quality metrics, each computed in a single scan regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.columns import column

# The relative rank error of each quartile is at most 1 / accuracy.
_QUARTILE_ACCURACY = 20_000


def null_profile(df: DataFrame, *extra_metrics: Column) -> DataFrame:
    """Return ``null_count``, ``nan_count`` (floats only) and extra metrics per ``column_name``."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(column(name))).alias("null_count"),
            _nan_count(name, dtype).alias("nan_count"),
            *extra_metrics,
        )
        for name, dtype in df.dtypes
    ]
    return _aggregate_to_rows(df, profiles)


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and approximate quartiles per numeric column.

    Null and NaN values are ignored.
    """
    return _aggregate_to_rows(df, [_summary_struct(name) for name in columns])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def daily_volume_change(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the daily ``row_count`` and its day-over-day change, including days with no rows."""
    # The unpartitioned window is safe: it sees one row per day, regardless of table size.
    day_window = Window.orderBy("day")
    daily_counts_df = (
        df.filter(F.col(timestamp_col).isNotNull())
        .groupBy(F.to_date(timestamp_col).alias("day"))
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "gap_start": F.coalesce(
                    F.date_add(F.lag("day").over(day_window), 1), F.col("day")
                ),
                "rows_before_gap": F.lag("rows").over(day_window),
            }
        )
    )
    event_date = F.col("event_date")
    row_count = F.when(event_date == F.col("day"), F.col("rows")).otherwise(0)
    previous_count = F.when(
        event_date == F.col("gap_start"), F.col("rows_before_gap")
    ).otherwise(0)
    return daily_counts_df.withColumn(
        "event_date", F.explode(F.sequence("gap_start", "day"))
    ).select(
        event_date,
        row_count.alias("row_count"),
        previous_count.alias("previous_count"),
        (row_count - previous_count).alias("count_change"),
    )


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*aggregates).alias("rows")).select(F.inline("rows"))


def _nan_count(name: str, dtype: str) -> Column:
    if dtype in ("float", "double"):
        return F.count_if(F.isnan(column(name)))
    return F.lit(None).cast("bigint")


def _summary_struct(name: str) -> Column:
    value = F.nanvl(column(name).cast("double"), F.lit(None))
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("stddev_value"),
        F.min(value).alias("min_value"),
        quartiles[0].alias("p25"),
        quartiles[1].alias("p50"),
        quartiles[2].alias("p75"),
        F.max(value).alias("max_value"),
    )
