"""Join operators that handle skewed keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemill.operators.skew import build_hot_key_marker, row_salt
from tidemill.plans.workspace import materialize
from tidemill.session import get_target_parallelism, get_size_setting_bytes

logger = logging.getLogger(__name__)

# Spark's broadcast threshold is meant for compressed bytes, while lookups are measured as text.
_TEXT_BYTES_PER_STORED_BYTE = 3

# Maximum number of keys to inline in an IN filter.
_MAX_FILTER_KEYS = 200


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key. Null keys never match.

    The lookup is eagerly materialized and measured. If it fits the session's broadcast threshold,
    it is broadcast to avoid shuffling ``df``. Otherwise hot keys are salted across all tasks, and
    only the lookup rows for those keys are replicated.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    lookup_df = materialize(lookup_df)
    size_bytes = _size_in_bytes(lookup_df)
    threshold = get_size_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if size_bytes <= threshold * _TEXT_BYTES_PER_STORED_BYTE:
        joined_df = df.join(F.broadcast(lookup_df), list(keys), how)
    else:
        logger.info(
            "a lookup by %s is too large to broadcast: %d bytes",
            ", ".join(keys),
            size_bytes,
        )
        # Without the hint, Spark could still broadcast the lookup based on its own size estimate.
        joined_df = _salted_join(df, lookup_df.hint("merge"), keys, how)
    return joined_df.select(
        *df.columns, *(name for name in joined_df.columns if name not in df.columns)
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def filter_to_key_range(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is between the minimum and maximum key of ``other_df``.

    Use this before joining a large history table to a small batch. The bounds are literals, so
    predicate pushdown skips all files and row groups outside the range.
    """
    bounds = other_df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return df.filter(F.col(key).between(*_literals(bounds, df.schema[key].dataType)))


def filter_to_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a history table to a batch's keys, like :func:`semi_join` but with data skipping.

    If the batch has few keys, an IN filter replaces the join.
    """
    key_rows = (
        batch_df.select(key)
        .distinct()
        .select(F.col(key).cast("string"))
        .take(_MAX_FILTER_KEYS + 1)
    )
    if len(key_rows) > _MAX_FILTER_KEYS:
        return semi_join(
            filter_to_key_range(history_df, batch_df, key), batch_df, [key]
        )
    key_literals = _literals(
        [value for (value,) in key_rows], history_df.schema[key].dataType
    )
    return history_df.filter(F.col(key).isin(key_literals))


def join_within_days(
    anchors_df: DataFrame,
    events_df: DataFrame,
    key: str,
    anchor_date_col: str,
    event_date_col: str,
    min_days: int = 1,
    max_days: int = 7,
) -> DataFrame:
    """Join events to anchors by key, keeping those ``min_days`` to ``max_days`` later, inclusive."""
    days_after = F.datediff(event_date_col, anchor_date_col)
    return lookup_join(events_df, anchors_df, [key], "inner").filter(
        days_after.between(min_days, max_days)
    )


def join_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Inner join two versions of a table on a unique key, as ``old`` and ``new`` structs."""
    old_struct_df = old_df.select(key, F.struct(*old_df.columns).alias("old"))
    return old_struct_df.join(
        new_df.select(key, F.struct(*new_df.columns).alias("new")), key
    )


def _literals(values: Sequence[str | None], data_type: DataType) -> list[Column]:
    """Cast strings to typed literals. Using strings avoids local time zone conversion in Python."""
    return [F.lit(value).cast(data_type) for value in values]


def _size_in_bytes(df: DataFrame) -> int:
    """Measure the rows as JSON, since Spark's estimates use compressed sizes or are missing."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.agg(F.sum(F.octet_length(row_json))).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    mark_hot_keys = build_hot_key_marker(df, keys)
    if mark_hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = get_target_parallelism(df.sparkSession)
    is_hot = F.col("_hot")
    salted_df = mark_hot_keys(df).withColumn(
        "_salt", F.when(is_hot, row_salt(df, num_salts)).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = mark_hot_keys(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    joined_df = salted_df.drop("_hot").join(
        replicated_df.drop("_hot").hint("merge"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")
