"""Named queries over the archived password lists and dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import read_archived_lines, restore_lines
from tidemill.sources.tables import read_table
from tidemill.workloads.words import jobs
from tidemill.workloads.words.profiles import find_palindromes


def password_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report password lengths, character classes and the most common prefixes and suffixes."""
    output_dir = new_work_folder(spark, "password-report")
    jobs.profile_passwords(
        spark, restore_lines(spark, data_dir, "passwords"), output_dir
    )
    return read_table(spark, f"{output_dir}/report")


def dictionary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary's profile report.

    Includes the word count, the longest and shortest words, the length distribution and the
    number of words containing the job's default letter.
    """
    output_dir = new_work_folder(spark, "dictionary-report")
    jobs.profile_dictionary(
        spark, restore_lines(spark, data_dir, "dictionary"), output_dir
    )
    return read_table(spark, f"{output_dir}/report")


def dictionary_palindromes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary lines that are palindromes."""
    lines = read_archived_lines(spark, data_dir, "dictionary")
    return find_palindromes(lines.withColumnRenamed("line_text", "word"))
