"""Independent DuckDB reference SQL for the log queries."""

from tidemill.workloads.sql_fragments import (
    WHITESPACE_CHARS,
    try_cast_double,
    cast_decimal,
    select_lines,
    round_quotient,
)

_SENSOR_LOG_CTE = f"""
WITH split AS (
    SELECT file_name, line_no, string_split(line_text, '|') AS f,
        {try_cast_double("f[3]")} AS temperature, {try_cast_double("f[4]")} AS pressure,
        CASE WHEN len(f) < 6 THEN 'short_line'
            WHEN temperature IS NULL AND f[3] NOT IN ('NULL', 'NaN') THEN 'bad_number'
            WHEN pressure IS NULL AND f[4] NOT IN ('NULL', 'NaN') THEN 'bad_number'
        END AS reject_reason
    FROM {select_lines("sensors")}
), readings AS (
    SELECT file_name, line_no, f[1] AS time_text, f[2] AS sensor_id, temperature, pressure,
        f[5] AS status, nullif(f[6], 'NULL') AS error_code
    FROM split WHERE reject_reason IS NULL
), breaches AS (FROM readings WHERE pressure > 10 AND temperature > 26)
"""

SENSOR_LOG_PARSE = f"""
{_SENSOR_LOG_CTE} FROM readings UNION ALL BY NAME
SELECT file_name, line_no, reject_reason FROM split WHERE reject_reason IS NOT NULL
"""

SENSOR_LIMIT_BREACHES = (
    f"{_SENSOR_LOG_CTE} SELECT * EXCLUDE (status, error_code) FROM breaches"
)

SENSOR_LOG_REPORT = f"""
{_SENSOR_LOG_CTE}
SELECT 'status_count' AS report, status AS label, count(*)::DOUBLE AS amount
    FROM readings GROUP BY ALL
UNION ALL SELECT 'sensor_errors', sensor_id, count(*)
    FROM readings WHERE status = 'ERROR' GROUP BY ALL
UNION ALL SELECT 'error_code_count', error_code, count(*)
    FROM readings WHERE error_code IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mean_temperature', 'all',
    {round_quotient(f"sum({cast_decimal('temperature')})", "count(temperature)", 2, "round_even")} FROM readings
UNION ALL SELECT 'breach_count', 'all', count(*) FROM breaches
"""

_TOKEN_PATTERN = f"'[^{WHITESPACE_CHARS}]+'"

_ACCESS_LOG_CTE = f"""
WITH split AS (
    SELECT file_name, line_no, regexp_extract_all(line_text, {_TOKEN_PATTERN}) AS t
    FROM {select_lines("access")}
), requests AS (
    SELECT file_name, line_no, t[1] AS ip, trim(array_to_string(t[6:8], ' '), '"') AS request,
        regexp_extract_all(request, {_TOKEN_PATTERN})[1] AS method,
        regexp_extract_all(request, {_TOKEN_PATTERN})[2] AS endpoint, t[9] AS status,
        coalesce(if(regexp_full_match(t[10], '[0-9]+'), try_cast(t[10] AS BIGINT), NULL), 0)
            AS size_bytes,
        false AS rejected
    FROM split WHERE len(t) >= 10
)
"""

ACCESS_LOG_PARSE = f"""
{_ACCESS_LOG_CTE} FROM requests UNION ALL BY NAME
SELECT file_name, line_no, true AS rejected FROM split WHERE len(t) < 10
"""

ACCESS_LOG_REPORT = f"""
{_ACCESS_LOG_CTE}
SELECT 'summary' AS report, 'requests' AS label, count(*)::DOUBLE AS amount FROM requests
UNION ALL SELECT 'summary', 'unique_ips', count(DISTINCT ip) FROM requests
UNION ALL SELECT 'summary', 'mean_size', avg(size_bytes) FROM requests
UNION ALL SELECT 'summary', 'success_percent', coalesce(avg(if(status = '200', 100, 0)), 0)
    FROM requests
UNION ALL SELECT 'status', status, count(*) FROM requests GROUP BY ALL
UNION ALL SELECT 'method', method, count(*) FROM requests GROUP BY ALL
UNION ALL (
    SELECT 'top_endpoint', endpoint, count(*) FROM requests GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 5
)
"""
