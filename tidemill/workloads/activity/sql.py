"""Independent reference implementations of the activity queries in DuckDB SQL."""

from tidemill.workloads.sql_fragments import cast_decimal, round_quotient

_TIMESTAMPED_LOG = r"""(
SELECT *, if(regexp_full_match(time_text, '\d\d-[A-Za-z]{3}-\d{4} ([01]\d|2[0-3]):\d\d'),
    try_strptime(time_text, '%d-%b-%Y %H:%M'), NULL) AS t
FROM activity_log
)"""

SESSION_DAILY_EVENT_COUNTS = f"""
SELECT t::DATE AS event_date, count(event_id) AS total_events FROM {_TIMESTAMPED_LOG} GROUP BY ALL
"""

SESSIONS_PER_USER = """
SELECT user_id, count(DISTINCT session_id) AS unique_sessions FROM activity_log GROUP BY ALL
"""

SESSION_DURATIONS = f"""
SELECT user_id, session_id, count(*) AS event_count, min(t) AS first_time, max(t) AS last_time,
    date_diff('second', min(t), max(t)) AS duration_seconds
FROM {_TIMESTAMPED_LOG} GROUP BY ALL
"""

SESSION_EVENT_COUNTS = (
    f"SELECT user_id, session_id, event_count FROM ({SESSION_DURATIONS})"
)

SESSION_LOG_REPORT = f"""
WITH purchases AS (
    SELECT {cast_decimal("amount", 12)} AS paid FROM activity_log
    WHERE event_type = 'purchase' AND isfinite(amount)
)
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id FROM activity_log)) AS unique_users,
    (SELECT count(*) FROM (SELECT DISTINCT session_id FROM activity_log)) AS unique_sessions,
    count(*) AS purchase_count, sum(paid)::DOUBLE AS purchase_sum,
    {round_quotient("sum(paid)", "count(*)", 2)} AS purchase_mean,
    (SELECT {round_quotient("sum(duration_seconds)", "count(duration_seconds)", 2)}
        FROM ({SESSION_DURATIONS})) AS mean_session_seconds
FROM purchases
"""

DEVICE_SESSION_COUNTS = """
SELECT user_id, activity_date, usability_rating,
    coalesce(sessions_by_device['mobile'], 0) + coalesce(sessions_by_device['desktop'], 0)
        + coalesce(sessions_by_device['tablet'], 0) AS total_sessions_count,
    coalesce(sessions_by_device['mobile'], 0) AS mobile_sessions
FROM device_activity
"""

DEVICE_HIGH_RATED_ACTIVITY = f"""
{DEVICE_SESSION_COUNTS} WHERE usability_rating > 3.5 AND NOT isnan(usability_rating)
"""

DEVICE_ACTIVITY_REPORT = f"""
SELECT s.user_id, total_sessions_all_time, unique_pages
FROM (
    SELECT user_id, sum(total_sessions_count)::BIGINT AS total_sessions_all_time
    FROM ({DEVICE_SESSION_COUNTS}) GROUP BY ALL
) s JOIN (
    SELECT user_id, list_sort(list_distinct(flatten(list(visited_pages)))) AS unique_pages
    FROM device_activity GROUP BY ALL
) p ON s.user_id IS NOT DISTINCT FROM p.user_id
"""
