"""DataFrame and Column helpers shared by the operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Several copies of each batch are held in Python and JVM off-heap memory. Spark's default is 64 MB.
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def in_batches(func: Callable, data_type: str, col: Column) -> Column:
    """Apply ``func`` as an iterator-style Arrow UDF to a column of large values."""
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(func, data_type)(col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may use it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame whose records are embedded in the query plan as a literal."""
    parsed = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse :func:`pack_row` and append ``result_cols``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *result_cols)
