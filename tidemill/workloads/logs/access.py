"""Positional parsing and reporting for web server access logs in Common Log Format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import is_full_match, tokens
from tidemill.operators.parsing import build_parsed_lines
from tidemill.operators.reports import (
    unpivot_summary,
    count_by,
    top_labels,
    union_with_label,
)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields or reject it as short_line. Invalid sizes default to 0."""
    client_ip, status, size = (F.get("tokens", idx) for idx in (0, 8, 9))
    quoted_request = F.array_join(F.slice("tokens", 6, 3), " ")
    tokenized_df = (
        lines.withColumn("tokens", tokens(F.col("line_text")))
        .withColumn("request", F.btrim(quoted_request, F.lit('"')))
        .withColumn("request_tokens", tokens(F.col("request")))
    )
    size_bytes = F.when(is_full_match(size, "[0-9]+"), size.try_cast("bigint"))
    fields = {
        "ip": client_ip,
        "request": F.col("request"),
        "method": F.get("request_tokens", 0),
        "endpoint": F.get("request_tokens", 1),
        "status": status,
        "size_bytes": F.coalesce(size_bytes, F.lit(0)),
    }
    return build_parsed_lines(tokenized_df, fields, F.when(size.isNull(), "short_line"))


def summarize_traffic(requests: DataFrame) -> DataFrame:
    """Compute the request count, distinct IP count, mean response size and HTTP 200 percentage."""
    success_percent = F.try_divide(
        F.count_if(F.col("status") == "200") * 100, F.count("*")
    )
    return requests.agg(
        F.count("*").alias("requests"),
        F.count_distinct("ip").alias("unique_ips"),
        F.avg("size_bytes").alias("mean_size"),
        F.coalesce(success_percent, F.lit(0.0)).alias("success_percent"),
    )


def count_requests_by_status(requests: DataFrame) -> DataFrame:
    """Count requests by HTTP status code."""
    return count_by(requests, "status")


def count_requests_by_method(requests: DataFrame) -> DataFrame:
    """Count requests by HTTP method."""
    return count_by(requests, "method")


def get_top_endpoints(requests: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most requested endpoints. The query string is part of the endpoint."""
    return top_labels(count_by(requests, "endpoint"), k)


def build_access_reports(requests: DataFrame) -> DataFrame:
    """Union all request metrics into ``report``, ``label`` and ``amount`` columns."""
    return union_with_label(
        {
            "summary": unpivot_summary(summarize_traffic(requests), "double"),
            "status": count_requests_by_status(requests),
            "method": count_requests_by_method(requests),
            "top_endpoint": get_top_endpoints(requests).drop("place"),
        }
    )
