"""Event-time window aggregations finalized by a watermark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window_seconds: int = 10,
    lateness_seconds: int = 10,
) -> DataFrame:
    """Aggregate by key over epoch-aligned tumbling windows, identified by ``window_start``.

    On a stream, a window is emitted once and its state evicted after a row ``lateness_seconds``
    past its end is seen. Late rows for that window in subsequent batches are dropped.
    """
    window = F.window(time_col, f"{window_seconds} seconds")
    return (
        df.withWatermark(time_col, f"{lateness_seconds} seconds")
        .groupBy(window, *keys)
        .agg(*aggregates)
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
