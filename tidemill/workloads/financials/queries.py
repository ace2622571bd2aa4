"""Named queries over the archived annual financial statements."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import (
    read_archived_lines,
    restore_files,
    with_archived_line_numbers,
)
from tidemill.sources.tables import read_table
from tidemill.workloads.financials import jobs
from tidemill.workloads.financials.statements import (
    unpivot_measures,
    parse_statements,
    summarize_profit_bands,
)


def financials_profit_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV reporting job and return each company's years ranked by net profit growth."""
    work_dir = new_work_folder(spark, "financial-report")
    jobs.report_financials(
        spark, restore_files(spark, data_dir, "financials"), work_dir
    )
    growth = read_table(spark, f"{work_dir}/growth")
    return with_archived_line_numbers(
        growth, read_archived_lines(spark, data_dir, "financials")
    )


def financials_profit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year count and mean sales per company and profit band."""
    return summarize_profit_bands(
        parse_statements(read_archived_lines(spark, data_dir, "financials"))
    )


def financials_normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annual amount with the normalized column name from its file's header."""
    return unpivot_measures(read_archived_lines(spark, data_dir, "financials"))
