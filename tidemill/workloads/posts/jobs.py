"""Reporting job for social media post exports."""

from pyspark.sql import SparkSession

from tidemill.sources.lines import read_lines, store_parsed
from tidemill.sources.tables import write_tables
from tidemill.workloads.posts.engagement import (
    build_engagement_report,
    parse_posts,
    get_top_posts,
)


def report_posts(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Report likes and comments overall, per post type and for the top posts.

    Writes the tables posts, rejects, engagement and top_posts.
    """
    posts = store_parsed(
        parse_posts(read_lines(spark, input_path)), output_dir, "posts"
    )
    write_tables(
        output_dir,
        {
            "engagement": build_engagement_report(posts),
            "top_posts": get_top_posts(posts),
        },
    )
