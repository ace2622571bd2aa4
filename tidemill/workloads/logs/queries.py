"""Named queries over the archived sensor and web server logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.parsing import get_accepted_lines
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import read_archived_lines, restore_lines
from tidemill.sources.lines import store_parsed
from tidemill.sources.tables import read_table
from tidemill.workloads.logs import jobs
from tidemill.workloads.logs.access import parse_access_log
from tidemill.workloads.logs.sensors import parse_sensor_log, filter_limit_breaches


def sensor_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store the sensor logs, returning a reading or reject reason for each line."""
    return _write_and_union_with_rejects(
        parse_sensor_log(read_archived_lines(spark, data_dir, "sensors"))
    )


def sensor_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor log job and return its report metrics."""
    work_dir = new_work_folder(spark, "sensor-report")
    jobs.report_sensor_logs(spark, restore_lines(spark, data_dir, "sensors"), work_dir)
    return read_table(spark, f"{work_dir}/reports")


def sensor_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exceed both the pressure and temperature limits."""
    parsed_df = parse_sensor_log(read_archived_lines(spark, data_dir, "sensors"))
    return filter_limit_breaches(get_accepted_lines(parsed_df))


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store the access logs, returning one row per line with a ``rejected`` flag."""
    lines = _write_and_union_with_rejects(
        parse_access_log(read_archived_lines(spark, data_dir, "access"))
    )
    return lines.withColumn("rejected", F.col("reject_reason").isNotNull()).drop(
        "reject_reason"
    )


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the access log job and return its report metrics."""
    work_dir = new_work_folder(spark, "access-report")
    jobs.report_access_logs(spark, restore_lines(spark, data_dir, "access"), work_dir)
    return read_table(spark, f"{work_dir}/reports")


def _write_and_union_with_rejects(parsed_df: DataFrame) -> DataFrame:
    work_dir = new_work_folder(parsed_df.sparkSession, "parsed-log")
    valid_df = store_parsed(parsed_df, work_dir, "typed")
    rejected_df = read_table(parsed_df.sparkSession, f"{work_dir}/rejects").drop(
        "line_text"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)
