"""DuckDB reference SQL for the event queries."""

_ROLLUP_METRICS = """
    count(DISTINCT user_id) AS unique_users, sum(points_spent)::BIGINT AS total_spent,
    count(*) AS total_actions
"""

EVENTS_DAILY_ROLLUP = f"""
SELECT event_time::DATE AS event_date, event_type, {_ROLLUP_METRICS} FROM user_events GROUP BY ALL
"""

EVENTS_ROLLUP_STREAM = EVENTS_DAILY_ROLLUP

EVENTS_ROLLUP_MERGE_MONTHS = f"""
SELECT date_trunc('month', event_time)::DATE AS month_start, event_type, {_ROLLUP_METRICS}
FROM user_events GROUP BY ALL
"""

_COHORTS = (
    "SELECT user_id, min(event_time::DATE) AS cohort_date FROM user_events GROUP BY ALL"
)

EVENTS_COHORT_RETENTION = f"""
WITH counted AS (
    SELECT cohort_date, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (event_time::DATE - cohort_date BETWEEN 1 AND 7) AS back
    FROM user_events JOIN ({_COHORTS}) USING (user_id) GROUP BY ALL
)
SELECT cohort_date, users AS total_users_day_0, back AS returned_in_7_days,
    round_even(10000 * back / users, 0) / 100 AS retention_7d_percent
FROM counted
"""

EVENTS_RETURNS_BY_DAY = f"""
SELECT cohort_date, (event_time::DATE - cohort_date)::INT AS days_after,
    count(DISTINCT user_id) AS active_users
FROM user_events JOIN ({_COHORTS}) USING (user_id)
WHERE days_after BETWEEN 1 AND 7 GROUP BY ALL
"""

EVENTS_DAILY_VOLUME_CHANGE = """
WITH calendar AS (
    SELECT unnest(generate_series(min(event_time::DATE), max(event_time::DATE), INTERVAL 1 DAY))
        ::DATE AS event_date
    FROM user_events
), counted AS (
    SELECT event_date, count(event_time) AS row_count
    FROM calendar LEFT JOIN user_events ON event_time::DATE = event_date GROUP BY ALL
)
SELECT *, lag(row_count) OVER (ORDER BY event_date) AS previous_count,
    row_count - previous_count AS count_change
FROM counted
"""

EVENTS_DUPLICATE_IDS = """
SELECT event_id, count(*) AS copies FROM user_events GROUP BY ALL HAVING copies > 1
"""

EVENTS_MONTHLY_TABLE_LOAD = """
SELECT strftime(event_time, '%Y%m')::INT AS event_month, count(*) AS row_count,
    count(DISTINCT user_id) AS unique_users, sum(points_spent)::BIGINT AS total_spent,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM user_events GROUP BY ALL
"""

ORDERS_MONTHLY_TABLE_LOAD = """
SELECT strftime(o_orderdate, '%Y%m')::INT AS order_month, count(*) AS orders,
    count(DISTINCT o_custkey) AS buyers,
    if(bool_and(isfinite(o_totalprice)),
        sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(27, 12)))::DOUBLE, sum(o_totalprice))
        AS turnover
FROM orders GROUP BY ALL
"""

EVENTS_EXPIRE_OLD_ROWS = f"""
SELECT event_time::DATE AS event_date, event_type, {_ROLLUP_METRICS},
    count(*) FILTER (event_time > TIMESTAMP '2025-06-17 12:00' - INTERVAL 30 DAY) AS raw_rows_kept
FROM user_events
WHERE event_time::DATE::TIMESTAMP > TIMESTAMP '2025-06-17 12:00' - INTERVAL 180 DAY
GROUP BY ALL
"""

EVENTS_ARCHIVE_INACTIVE_USERS = """
WITH activity AS (
    SELECT user_id, count(*) AS events, max(event_time) AS last_event,
        first(user_info.registration_date
            ORDER BY event_time, event_id, user_info.registration_date) AS registration_date
    FROM user_events GROUP BY ALL
)
SELECT user_id, registration_date, last_event,
    coalesce(registration_date < TIMESTAMP '2025-06-17 12:00' - INTERVAL 30 DAY
        AND last_event < TIMESTAMP '2025-06-17 12:00' - INTERVAL 14 DAY, false) AS archived,
    if(archived, events, 0) AS archived_rows, if(archived, 0, events) AS live_rows
FROM activity
"""

EVENTS_INACTIVE_USERS = f"""
SELECT user_id, registration_date, last_event FROM ({EVENTS_ARCHIVE_INACTIVE_USERS}) WHERE archived
"""

EVENTS_ARCHIVE_REPORT = f"""
WITH ids AS (SELECT coalesce(list(user_id ORDER BY user_id), []) AS ids
    FROM ({EVENTS_INACTIVE_USERS})
), sized AS (SELECT ids, greatest((len(ids) + 999) // 1000, 1)::INT AS page_count FROM ids)
SELECT DATE '2025-06-17' AS report_date, (page + 1)::INT AS page_no, page_count,
    len(ids) AS archived_users_count, ids[page * 1000 + 1 : page * 1000 + 1000] AS archived_user_ids
FROM sized, unnest(range(page_count)) pages(page)
"""
