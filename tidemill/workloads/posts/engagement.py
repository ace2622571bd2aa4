"""Figures from lines of the form ``post id,post type,comments,likes``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_whole, rounded_quotient
from tidemill.functions.text import split_literal
from tidemill.operators.parsing import build_parsed_lines
from tidemill.operators.reports import union_with_label
from tidemill.operators.rows import top_k

# The export header, which appears more than once in concatenated exports.
HEADER = "Post_id,Post_Type,comments,likes"
METRICS = ("likes", "comments")


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns, or reject it as short_line or bad_number."""
    post_id, post_type, comments, likes = (F.get("cells", i) for i in range(4))
    numeric_fields = {"post_id": post_id, "comments": comments, "likes": likes}
    typed_df = (
        lines.filter(F.col("line_text") != HEADER)
        .withColumn("cells", split_literal(F.col("line_text"), ","))
        .withColumns({name: parse_whole(col) for name, col in numeric_fields.items()})
    )
    has_invalid_number = F.isnull("post_id") | F.isnull("comments") | F.isnull("likes")
    reject_reason = F.when(likes.isNull(), "short_line").when(
        has_invalid_number, "bad_number"
    )
    fields = {"post_type": post_type, **{name: F.col(name) for name in numeric_fields}}
    return build_parsed_lines(typed_df, fields, reject_reason)


def compute_engagement_totals(posts: DataFrame) -> DataFrame:
    """Compute the post count and the total and mean likes and comments."""
    return posts.agg(*_build_engagement_aggregates())


def compute_engagement_by_type(posts: DataFrame) -> DataFrame:
    """Compute the post count and the total and mean likes and comments per post type."""
    return posts.groupBy("post_type").agg(*_build_engagement_aggregates())


def build_engagement_report(posts: DataFrame) -> DataFrame:
    """Union the per-type and overall engagement metrics, labeled by ``scope``."""
    return union_with_label(
        {
            "type": compute_engagement_by_type(posts),
            "all": compute_engagement_totals(posts),
        },
        "scope",
    )


def get_top_posts(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` posts by ``metric_value`` for each ``metric``."""
    order_by = [F.desc("metric_value"), "post_id", "post_type"]
    posts_by_metric = {
        metric: posts.select(
            "post_id", "post_type", F.col(metric).alias("metric_value")
        )
        for metric in METRICS
    }
    return union_with_label(
        {metric: top_k(df, k, order_by) for metric, df in posts_by_metric.items()},
        "metric",
    )


def _build_engagement_aggregates() -> list[Column]:
    post_count = F.count("*")
    totals = [
        F.coalesce(F.sum(metric), F.lit(0)).alias(f"total_{metric}")
        for metric in METRICS
    ]
    means = [
        rounded_quotient(F.sum(metric), post_count, 1, half_even=True).alias(
            f"mean_{metric}"
        )
        for metric in METRICS
    ]
    return [post_count.alias("post_count"), *totals, *means]
