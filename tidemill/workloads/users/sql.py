"""Independent DuckDB SQL reference implementations of the user queries."""

_FIELD_HISTORY_QUERY = """
WITH assignments AS (
    SELECT w.write_id, user_id, written_at, written_by, set_columns, unnest([
        {col: 'full_name', field_changed: 'name', at_first: u.full_name, new_value: w.full_name},
        {col: 'email', field_changed: 'email', at_first: u.email, new_value: w.email},
        {col: 'user_role', field_changed: 'role', at_first: u.user_role, new_value: w.user_role}
    ], recursive := true)
    FROM user_writes w JOIN app_users u USING (user_id) WHERE op = 'update'
)
SELECT *, if(row_number() OVER w = 1, at_first, lag(new_value) OVER w) AS old_value,
    lead(write_id) OVER w IS NULL AS is_last
FROM assignments WHERE list_contains(set_columns, col)
WINDOW w AS (PARTITION BY user_id, col ORDER BY written_at, write_id)
"""

# Excludes audit_id because its values are nondeterministic.
USERS_AUDIT_TRAIL = f"""
SELECT write_id, user_id, written_at AS changed_at, written_by AS changed_by, field_changed,
    old_value, new_value
FROM ({_FIELD_HISTORY_QUERY}) WHERE old_value IS DISTINCT FROM new_value
"""

USERS_AUDIT_DAILY_EXPORT = f"""
SELECT changed_at::DATE AS export_date, * FROM ({USERS_AUDIT_TRAIL})
WHERE export_date BETWEEN DATE '2025-06-14' AND DATE '2025-06-16'
"""

USERS_NET_CHANGES = f"""
SELECT user_id, field_changed, at_first AS old_value, new_value
FROM ({_FIELD_HISTORY_QUERY}) WHERE is_last AND at_first IS DISTINCT FROM new_value
"""

USERS_APPLY_WRITES = f"""
WITH final AS (
    SELECT user_id, map(list(col), list([new_value])) AS assigned
    FROM ({_FIELD_HISTORY_QUERY}) WHERE is_last GROUP BY ALL
), touched AS (
    SELECT user_id, max(written_at) AS written_at FROM user_writes WHERE op = 'update' GROUP BY ALL
)
SELECT user_id,
    coalesce(assigned['full_name'], [full_name])[1] AS full_name,
    coalesce(assigned['email'], [email])[1] AS email,
    coalesce(assigned['user_role'], [user_role])[1] AS user_role,
    coalesce(written_at, updated_at) AS updated_at,
    if(written_at IS NULL, 'untouched', 'updated') AS origin
FROM app_users LEFT JOIN final USING (user_id) LEFT JOIN touched USING (user_id)
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM app_users)
        + row_number() OVER (ORDER BY written_at, write_id),
    full_name, email, user_role, written_at, 'inserted'
FROM user_writes WHERE op = 'insert'
"""

USERS_BULK_UPDATE_AUDITED = """
SELECT user_id, full_name, email, if(matched, 'admin', u.user_role) AS user_role,
    if(matched, TIMESTAMP '2025-06-17 12:00', updated_at) AS updated_at,
    matched AND u.user_role IS DISTINCT FROM 'admin' AS audited,
    if(audited, u.user_role, NULL) AS old_role
FROM (SELECT *, coalesce(email LIKE '%@corp.test', false) AS matched FROM app_users) u
"""

USERS_DATABASE_ROUND_TRIP = (
    "SELECT * FROM app_users WHERE updated_at >= TIMESTAMP '2025-01-01'"
)

USERS_DIMENSION_FROM_RANGE = """
SELECT i + 1 AS user_id, 'User_' || i AS user_name,
    ['USA', 'Canada', 'Germany', 'France', 'UK'][i // 200 % 5 + 1] AS country,
    TIMESTAMP '2025-06-17 12:00' - to_days((i // 20)::INT) AS created_at
FROM (SELECT row_number() OVER () - 1 AS i FROM app_users)
"""
