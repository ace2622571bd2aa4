"""Independent DuckDB SQL reference implementations of the change data capture (CDC) queries."""

from tidemill.workloads.sql_fragments import (
    try_cast_timestamp,
    extract_json_integer,
    select_topic_messages,
)

_CHANGES = f"""(
SELECT partition_id, msg_offset, arrived_at, j->>'op' AS op,
    {extract_json_integer("j", "source.lsn")} AS lsn,
    {extract_json_integer("j", "before.id")} AS old_id, {extract_json_integer("j", "after.id")} AS new_id,
    j->>'$.after.name' AS name,
    CASE json_type(j, '$.after.created_at')
        WHEN 'VARCHAR' THEN {try_cast_timestamp("(j->>'$.after.created_at')")}
        ELSE make_timestamp({extract_json_integer("j", "after.created_at")})
    END AS created
FROM {select_topic_messages("row_changes")}
)"""

CDC_CLASSIFY_CHANGES = f"""
SELECT partition_id, msg_offset, op,
    CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'other' END
        AS change_kind,
    if(op = 'c', new_id, NULL) AS row_id, if(op = 'c', name, NULL) AS row_name,
    if(op = 'c', created, NULL) AS created_at
FROM {_CHANGES}
"""

CDC_UPDATE_CHANGELOG = f"""
SELECT partition_id, msg_offset, coalesce(new_id, 0) AS row_id, coalesce(name, '') AS row_name,
    coalesce(date_trunc('second', created), TIMESTAMP '2025-06-17 12:00') AS created_at, op,
    TIMESTAMP '2025-06-17 12:00' AS ts
FROM {_CHANGES} WHERE op = 'u'
"""

CDC_RECENT_CHANGES = f"""
SELECT row_number() OVER (ORDER BY ts DESC, msg_offset DESC, partition_id DESC)::INT AS place, *
FROM (
    SELECT partition_id, msg_offset, coalesce(new_id, 0) AS row_id, coalesce(name, '') AS row_name,
        date_trunc('second', arrived_at) AS ts
    FROM {_CHANGES} WHERE op = 'u'
) QUALIFY place <= 10
"""

CDC_UPSERT_CURRENT_ROWS = f"""
SELECT row_id, name AS row_name, created AS created_at, lsn
FROM (SELECT *, if(op = 'd', old_id, new_id) AS row_id FROM {_CHANGES})
WHERE op IN ('c', 'r', 'u', 'd') AND row_id IS NOT NULL
QUALIFY op <> 'd' AND 1 =
    row_number() OVER (PARTITION BY row_id ORDER BY lsn DESC, partition_id DESC, msg_offset DESC)
"""
