"""Independent DuckDB SQL reference implementations of the file-drop queries."""

from tidemill.workloads.sql_fragments import try_cast_double, select_lines

_VALIDATION_CTES = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_first,
        string_split(line_text, ',') AS f, {try_cast_double("f[2]")} AS reading
    FROM {select_lines("incoming")} WHERE line_text <> '' AND file_name LIKE '%.csv'
), sound AS (
    SELECT file_name, count(*) - 1 AS rows_read, count(*) FILTER (reading > 100) AS rows_kept
    FROM lines GROUP BY ALL
    HAVING bool_and(if(is_first, line_text = 'timestamp,value,category',
        len(f) <= 3 AND (reading IS NOT NULL OR coalesce(f[2], '') IN ('', 'NaN'))))
)
"""

FILE_DROP_FILTER_STREAM = f"""
{_VALIDATION_CTES}
SELECT 'filtered_' || file_name AS output_name, nullif(f[1], '') AS time_text, reading,
    nullif(f[3], '') AS category
FROM lines JOIN sound USING (file_name) WHERE reading > 100
"""

FILE_DROP_INGEST_LOG = f"""
{_VALIDATION_CTES}
SELECT file_name,
    CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored' WHEN rows_read IS NULL THEN 'failed'
        ELSE 'processed' END AS outcome,
    rows_read, rows_kept, if(outcome = 'processed', 'archive', 'incoming') AS source_location
FROM (SELECT DISTINCT file_name FROM {select_lines("incoming")}) LEFT JOIN sound USING (file_name)
"""

FILE_INVENTORY = f"""
SELECT file_name, size_bytes IS NOT NULL AS is_present, expected IS NOT NULL AS is_expected,
    size_bytes
FROM (
    SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes
    FROM {select_lines("incoming")} GROUP BY ALL
) FULL JOIN (
    SELECT unnest(['drop_000000.csv', 'drop_000001.csv', 'never_sent.csv']) AS file_name,
        true AS expected
) USING (file_name)
"""
