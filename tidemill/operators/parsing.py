"""Shared line parser output: every line is retained, with typed fields or a reject reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORIGIN_COLUMNS = ("file_name", "line_no")


def build_parsed_lines(
    lines_df: DataFrame, fields: Mapping[str, Column], reject_reason: Column
) -> DataFrame:
    """Return each line's origin, ``fields`` (null if rejected), ``reject_reason`` and raw text."""
    is_valid = F.col("reject_reason").isNull()
    typed_fields = [
        F.when(is_valid, value).alias(name) for name, value in fields.items()
    ]
    # The generator blocks predicate pushdown, which would copy the whole parser into each filter.
    validated_df = lines_df.withColumn(
        "reject_reason", F.explode(F.array(reject_reason))
    )
    return validated_df.select(
        *_get_origin_columns(lines_df), *typed_fields, "reject_reason", "line_text"
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the origin columns and fields of successfully parsed lines."""
    return parsed_df.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "line_text"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the origin columns, raw text and reject reason of lines that failed to parse."""
    rejected_df = parsed_df.filter(F.col("reject_reason").isNotNull())
    return rejected_df.select(
        *_get_origin_columns(parsed_df), "line_text", "reject_reason"
    )


def _get_origin_columns(lines_df: DataFrame) -> list[str]:
    return [name for name in _ORIGIN_COLUMNS if name in lines_df.columns]
