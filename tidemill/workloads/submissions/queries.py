"""Named queries over sign-up form submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import strip_space
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import load, get_table_path
from tidemill.sources.tables import StoredTable, read_table
from tidemill.workloads.submissions import jobs
from tidemill.workloads.submissions.rules import (
    DUPLICATE_REASONS,
    count_daily_anomalies,
)


def submissions_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed validation rule for each invalid submission."""
    work_dir = new_work_folder(spark, "validation")
    jobs.validate_submissions(load(spark, data_dir, "form_submissions"), work_dir)
    return read_table(spark, f"{work_dir}/rejected").select("submission_id", "reason")


def submissions_admit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid submission as accepted, already stored or an in-batch duplicate."""
    submissions = load(spark, data_dir, "form_submissions")
    work_dir = new_work_folder(spark, "admission")
    jobs.admit_submissions(submissions, load(spark, data_dir, "app_users"), work_dir)
    accepted = read_table(spark, f"{work_dir}/accepted").select(
        "submission_id", "email", F.lit("accepted").alias("outcome")
    )
    duplicates = (
        read_table(spark, f"{work_dir}/refused")
        .filter(F.col("reason").isin(*DUPLICATE_REASONS))
        .select("submission_id", strip_space(F.col("email")), "reason")
    )
    return accepted.union(duplicates)


def submissions_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return the accepted registrations."""
    accepted_table, _ = _run_ingestion(spark, data_dir)
    return accepted_table.read()


def submissions_refused_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return the raw rejected submissions, each with one reason."""
    _, rejected_table = _run_ingestion(spark, data_dir)
    return rejected_table.read()


def submissions_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of submissions with a future birth date or a blank name."""
    return count_daily_anomalies(load(spark, data_dir, "form_submissions"))


def _run_ingestion(
    spark: SparkSession, data_dir: str
) -> tuple[StoredTable, StoredTable]:
    work_dir = new_work_folder(spark, "intake")
    accepted_table = StoredTable(spark, f"{work_dir}/store")
    rejected_table = StoredTable(spark, f"{work_dir}/refused")
    source_dir = get_table_path(data_dir, "form_submissions")
    jobs.take_in_submissions(
        source_dir, accepted_table, rejected_table, f"{work_dir}/checkpoint"
    )
    return accepted_table, rejected_table
