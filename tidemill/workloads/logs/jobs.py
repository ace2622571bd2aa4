"""Jobs that parse log files into typed tables and reports, quarantining malformed lines."""

from pyspark.sql import SparkSession

from tidemill.sources.lines import read_lines, store_parsed
from tidemill.sources.tables import write_table, write_tables
from tidemill.workloads.logs.access import build_access_reports, parse_access_log
from tidemill.workloads.logs.sensors import (
    PRESSURE_LIMIT,
    TEMPERATURE_LIMIT,
    parse_sensor_log,
    filter_limit_breaches,
    build_sensor_reports,
)


def report_sensor_logs(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    pressure_limit: float = PRESSURE_LIMIT,
    temperature_limit: float = TEMPERATURE_LIMIT,
) -> None:
    """Report statuses, failing sensors, error codes, mean temperature and limit breaches.

    Writes the ``readings``, ``rejects``, ``reports`` and ``breaches`` tables.
    """
    readings = store_parsed(
        parse_sensor_log(read_lines(spark, input_path)), output_dir, "readings"
    )
    breaches = filter_limit_breaches(readings, pressure_limit, temperature_limit)
    write_tables(
        output_dir,
        {"reports": build_sensor_reports(readings, breaches), "breaches": breaches},
    )


def report_access_logs(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Report traffic, statuses, success rate, methods and the top endpoints of a web server.

    Writes the ``requests``, ``rejects`` and ``reports`` tables.
    """
    requests = store_parsed(
        parse_access_log(read_lines(spark, input_path)), output_dir, "requests"
    )
    write_table(build_access_reports(requests), f"{output_dir}/reports")
