"""Row selection: completeness filters, deduplication, top-k and sampling."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.columns import column

SortKeys = Sequence[Column | str]


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, evaluating them only once.

    Catalyst pushes a regular filter below the projection and inlines the column's expression, so a
    parsed column is reparsed for every reference. A generator that yields zero or one row is not
    pushed down.
    """
    singleton_if_true = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(singleton_if_true)).drop("_kept")


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true if none of the columns is null or NaN. It is never null."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    not_null_checks = [column(name).isNotNull() for name in columns]
    not_nan_checks = [~F.isnan(column(name)) for name in columns if name in float_cols]
    return reduce(and_, not_null_checks + not_nan_checks)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a null or NaN in any of the columns."""
    return filter_computed(df, is_complete(df, columns))


def top_k(
    df: DataFrame, k: int, order_by: SortKeys, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with a 1-based row number in ``place``.

    Each task emits only its local top ``k`` per group, so a large group is never shuffled in full.
    For deterministic results, ``order_by`` must break all ties.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.select(row_number.alias("place"), "*").filter(F.col("place") <= k)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: SortKeys) -> DataFrame:
    """Keep the first row per key, pruning duplicates before the shuffle. Null keys are equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def least_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the minimum ``value_col`` per key, ignoring rows with a null or NaN key or value.

    Spark uses sort aggregation for the minimum of a string, but hash aggregation for ``distinct``.
    Deduplicating first means only the distinct rows are sorted.
    """
    columns = [*keys, value_col]
    candidates_df = drop_incomplete(df.select(*columns).distinct(), columns)
    return candidates_df.groupBy(*keys).agg(F.min(value_col).alias(value_col))


def sample_rows(
    df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str | None = None
) -> DataFrame:
    """Sample each row with probability ``fraction``. Deterministic for the same files and seed.

    If ``key`` is given, sample by a hash of that column instead. Rows that share a key are then
    included or excluded together, and the sample is independent of the file layout.
    """
    if key is None:
        return df.sample(fraction=fraction, seed=seed)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), column(key).cast("string")))
    return df.filter(
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32
    )
