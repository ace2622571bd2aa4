"""Independent reference implementations of the topic queries in DuckDB SQL."""

from tidemill.workloads.sql_fragments import extract_json_integer

TOPIC_REPLAY_FROM_START = """
SELECT run_no, topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT 1 AS run_no, * FROM topic_messages WHERE arrived_at < TIMESTAMP '2025-06-10'
    UNION ALL SELECT 2, * FROM topic_messages
) GROUP BY ALL
"""

TOPIC_DECODE_INTEGER_STREAM = f"""
SELECT event_id, {extract_json_integer("j", "k", "INT")} AS decoded_value
FROM (SELECT event_id, CASE WHEN json_valid(props) THEN props END::JSON AS j FROM events)
"""
