"""Reporting job for a directory of annual financial statements."""

from pyspark.sql import SparkSession

from tidemill.sources.lines import number_lines, read_lines
from tidemill.sources.tables import write_table, write_tables
from tidemill.workloads.financials.statements import (
    parse_statements,
    summarize_profit_bands,
    rank_profit_growth,
)


def report_financials(spark: SparkSession, csv_path: str, output_dir: str) -> None:
    """Rank each company's fiscal years by net profit growth and summarize them by profit band.

    Writes the ``statements``, ``growth`` and ``bands`` tables.
    """
    lines = number_lines(read_lines(spark, csv_path))
    statements = write_table(parse_statements(lines), f"{output_dir}/statements")
    write_tables(
        output_dir,
        {
            "growth": rank_profit_growth(statements),
            "bands": summarize_profit_bands(statements),
        },
    )
