"""Named queries over archived files from the landing zone's incoming directory."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import restore_files
from tidemill.workloads.drops import jobs
from tidemill.workloads.drops.screening import read_published


def file_drop_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-drop job and read the published rows from its output files."""
    _, output_dir, _ = _process_drops(spark, data_dir)
    return read_published(spark, output_dir)


def file_drop_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, row counts and final location of each incoming file."""
    return jobs.report_file_drops(spark, *_process_drops(spark, data_dir)).drop("error")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming files and reconcile them against three expected file names."""
    expected_names = ["drop_000000.csv", "drop_000001.csv", "never_sent.csv"]
    return jobs.report_file_inventory(
        spark, restore_files(spark, data_dir, "incoming"), expected_names
    )


def _process_drops(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Restore and ingest the incoming files; return the watched, output and archive directories."""
    work_dir = new_work_folder(spark, "drops")
    job_dirs = (
        restore_files(spark, data_dir, "incoming"),
        f"{work_dir}/output",
        f"{work_dir}/archive",
    )
    jobs.filter_file_drops(spark, *job_dirs)
    return job_dirs
