"""Parse and report on sensor logs in ``time|sensor|temperature|pressure|status|error code`` format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal, rounded_mean
from tidemill.functions.text import split_literal
from tidemill.operators.parsing import build_parsed_lines
from tidemill.operators.reports import unpivot_summary, count_by, union_with_label

# Placeholders that loggers write for missing values. Numeric fields may also use NaN.
NULL_TOKEN = "NULL"
NUMERIC_NULL_TOKENS = (NULL_TOKEN, "NaN")

# A reading must exceed both limits to count as a breach.
PRESSURE_LIMIT, TEMPERATURE_LIMIT = 10.0, 26.0


def parse_sensor_log(lines: DataFrame) -> DataFrame:
    """Parse each line, ignoring extra fields, or reject it as short_line or bad_number."""
    time_text, sensor_id, temperature, pressure, status, error_code = (
        F.get("cells", idx) for idx in range(6)
    )
    tokenized_df = lines.withColumn(
        "cells", split_literal(F.col("line_text"), "|")
    ).withColumns(
        {"temperature": parse_decimal(temperature), "pressure": parse_decimal(pressure)}
    )
    invalid_temperature = F.col("temperature").isNull() & ~temperature.isin(
        *NUMERIC_NULL_TOKENS
    )
    invalid_pressure = F.col("pressure").isNull() & ~pressure.isin(*NUMERIC_NULL_TOKENS)
    reject_reason = F.when(error_code.isNull(), "short_line").when(
        invalid_temperature | invalid_pressure, "bad_number"
    )
    fields = {
        "time_text": time_text,
        "sensor_id": sensor_id,
        "temperature": F.col("temperature"),
        "pressure": F.col("pressure"),
        "status": status,
        "error_code": F.nullif(error_code, F.lit(NULL_TOKEN)),
    }
    return build_parsed_lines(tokenized_df, fields, reject_reason)


def count_readings_by_status(readings: DataFrame) -> DataFrame:
    """Count readings by status."""
    return count_by(readings, "status")


def count_errors_by_sensor(readings: DataFrame) -> DataFrame:
    """Count readings with status ERROR for each sensor."""
    return count_by(readings.filter(F.col("status") == "ERROR"), "sensor_id")


def count_readings_by_error_code(readings: DataFrame) -> DataFrame:
    """Count readings by non-null error code, regardless of status."""
    return count_by(readings.filter(F.col("error_code").isNotNull()), "error_code")


def compute_mean_temperature(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature to two decimal places using half-even rounding."""
    mean = rounded_mean(F.col("temperature"), 2, half_even=True)
    return readings.agg(mean.alias("mean_temperature"))


def filter_limit_breaches(
    readings: DataFrame,
    pressure_limit: float = PRESSURE_LIMIT,
    temperature_limit: float = TEMPERATURE_LIMIT,
) -> DataFrame:
    """Return readings that exceed both the pressure and temperature limits."""
    is_breach = (F.col("pressure") > pressure_limit) & (
        F.col("temperature") > temperature_limit
    )
    return readings.filter(is_breach).drop("status", "error_code")


def build_sensor_reports(readings: DataFrame, breaches: DataFrame) -> DataFrame:
    """Union all reading and breach metrics into ``report``, ``label`` and ``amount`` columns."""
    breach_count = breaches.agg(F.count("*"))
    return union_with_label(
        {
            "status_count": count_readings_by_status(readings),
            "sensor_errors": count_errors_by_sensor(readings),
            "error_code_count": count_readings_by_error_code(readings),
            "mean_temperature": unpivot_summary(
                compute_mean_temperature(readings).toDF("all"), "double"
            ),
            "breach_count": unpivot_summary(breach_count.toDF("all"), "double"),
        }
    )
