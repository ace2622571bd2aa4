"""Named queries over the archived social media post exports."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.parsing import get_accepted_lines
from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import read_archived_lines, restore_lines
from tidemill.sources.tables import read_table
from tidemill.workloads.posts import jobs
from tidemill.workloads.posts.engagement import parse_posts, get_top_posts


def posts_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like and comment metrics overall and per post type."""
    work_dir = new_work_folder(spark, "post-report")
    jobs.report_posts(spark, restore_lines(spark, data_dir, "posts"), work_dir)
    return read_table(spark, f"{work_dir}/engagement")


def posts_top_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts by likes and the top five by comments."""
    return get_top_posts(
        get_accepted_lines(parse_posts(read_archived_lines(spark, data_dir, "posts")))
    )
