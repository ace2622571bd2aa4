"""Independent DuckDB reference SQL for the post queries."""

from tidemill.workloads.sql_fragments import (
    select_lines,
    round_quotient,
    try_cast_integer,
)

_POSTS_SUBQUERY = f"""(
SELECT string_split(line_text, ',') AS f, {try_cast_integer("f[1]")} AS post_id, f[2] AS post_type,
    {try_cast_integer("f[3]")} AS comments, {try_cast_integer("f[4]")} AS likes
FROM {select_lines("posts")} WHERE post_id IS NOT NULL AND comments IS NOT NULL AND likes IS NOT NULL
)"""

POSTS_ENGAGEMENT_REPORT = f"""
SELECT if(grouping(post_type) = 1, 'all', 'type') AS scope, post_type, count(*) AS post_count,
    coalesce(sum(likes), 0)::BIGINT AS total_likes,
    coalesce(sum(comments), 0)::BIGINT AS total_comments,
    {round_quotient("sum(likes)", "count(*)", 1, "round_even")} AS mean_likes,
    {round_quotient("sum(comments)", "count(*)", 1, "round_even")} AS mean_comments
FROM {_POSTS_SUBQUERY} GROUP BY ROLLUP (post_type)
"""

POSTS_TOP_BY_METRIC = f"""
SELECT metric,
    row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, post_id, post_type)::INT
        AS place,
    post_id, post_type, metric_value
FROM {_POSTS_SUBQUERY} UNPIVOT (metric_value FOR metric IN (likes, comments)) QUALIFY place <= 5
"""
