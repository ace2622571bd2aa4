"""Hot key detection and salting for skewed data."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.columns import column
from tidemill.plans.workspace import materialize
from tidemill.session import get_target_parallelism, get_size_setting_bytes

HOT_KEY_SETTING = "spark.tidemill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum number of hot keys to inline in the plan. Larger sets are materialized and joined.
_MAX_LISTED_HOT_KEYS = 1_000
_BYTES_PER_HOT_KEY = 8


def build_hot_key_marker(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a transform that flags the hot keys of ``df`` in ``_hot``, or None if there are none.

    A key is hot if it has more rows than ``spark.tidemill.hotKeyRows``. Rows are counted eagerly by
    key hash, so each task shuffles only a hash and a count per key. The transform can also be
    applied to another DataFrame with the same key columns.
    """
    spark = df.sparkSession
    row_threshold = int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    key_counts_df = df.groupBy(key_hash.alias("_hot_key")).count()
    hot_keys_df = key_counts_df.filter(F.col("count") > row_threshold).select(
        "_hot_key"
    )
    hot_hashes = [
        key for (key,) in hot_keys_df.orderBy("_hot_key").take(_MAX_LISTED_HOT_KEYS + 1)
    ]
    if not hot_hashes:
        return None
    if len(hot_hashes) <= _MAX_LISTED_HOT_KEYS:
        return lambda input_df: input_df.withColumn("_hot", key_hash.isin(hot_hashes))

    hot_keys_df, hash_matches = materialize(hot_keys_df), key_hash == F.col("_hot_key")
    broadcast_threshold = get_size_setting_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )
    if hot_keys_df.count() * _BYTES_PER_HOT_KEY <= broadcast_threshold:
        hot_keys_df, num_salts = (
            F.broadcast(hot_keys_df.withColumn("_hot_copy", F.lit(0))),
            1,
        )
    else:
        # This join is skewed by the same hot keys, so it also needs salting.
        num_salts = get_target_parallelism(spark)
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        hot_keys_df = hot_keys_df.withColumn("_hot_copy", all_salts).hint("merge")

    def mark_hot_keys(input_df: DataFrame) -> DataFrame:
        salted_df = input_df.withColumn("_copy", row_salt(input_df, num_salts))
        joined_df = salted_df.join(
            hot_keys_df, hash_matches & (F.col("_copy") == F.col("_hot_copy")), "left"
        )
        marked_df = joined_df.withColumn("_hot", F.col("_hot_key").isNotNull())
        return marked_df.drop("_copy", "_hot_key", "_hot_copy")

    return mark_hot_keys


def row_salt(df: DataFrame, num_salts: int) -> Column:
    """Return a salt in ``[0, num_salts)`` that is stable across task retries.

    The hash includes the partition ID to spread identical rows from different partitions.
    """
    hashable_cols = [
        column(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    return F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.lit(num_salts))
