"""DuckDB reference SQL for the login queries."""

from tidemill.workloads.sql_fragments import cast_decimal, select_topic_messages

LOGIN_OUTBOX_RELAY = """
SELECT login_id, username, event_type, epoch_us(event_time) / 1000000 AS epoch_seconds
FROM user_logins WHERE NOT sent_to_topic
"""

# Omits login_id because its values are nondeterministic.
LOGIN_STREAM_INGEST = f"""
SELECT partition_id, msg_offset, j->>'user' AS username, j->>'event' AS event_type,
    make_timestamp(({cast_decimal("j->>'timestamp'")} * 1000000)::BIGINT) AS event_time
FROM {select_topic_messages("logins")}
"""

LOGIN_LAST_ACTIVITY = """
SELECT username, max(event_time) AS last_login, count(*) AS total_logins
FROM user_logins WHERE event_type = 'login' GROUP BY ALL
"""
