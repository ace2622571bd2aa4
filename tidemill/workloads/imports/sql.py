"""DuckDB reference SQL for the import queries."""

from tidemill.workloads.retail import sql as retail
from tidemill.workloads.sql_fragments import (
    extract_json_integer,
    try_cast_date,
    select_topic_messages,
    try_cast_integer,
)

_FRAMED_IMPORTS_CTE = f"""
WITH entries AS {select_topic_messages("sales_imports")},
markers AS (FROM entries WHERE (j->>'type') = 'import_end'),
records AS (
    SELECT r.*, m.msg_offset AS marker_offset
    FROM (FROM entries WHERE (j->>'type') IS DISTINCT FROM 'import_end') r
    ASOF JOIN markers m ON r.partition_id = m.partition_id AND r.msg_offset < m.msg_offset
)
"""

IMPORT_MARKED_LOAD = f"""
{_FRAMED_IMPORTS_CTE}
SELECT partition_id, msg_offset, marker_offset, {extract_json_integer("j", "id")} AS sale_id,
    j->>'product' AS product, (j->>'amount')::DOUBLE AS amount, j->>'region' AS region
FROM records
"""

IMPORT_LEDGER = f"""
{_FRAMED_IMPORTS_CTE}
SELECT partition_id, msg_offset AS marker_offset, j->>'table' AS table_name,
    {try_cast_date("(j->>'import_date')")} AS last_import_date,
    TIMESTAMP '2025-06-17 12:00' AS load_timestamp,
    {extract_json_integer("j", "row_count")} AS declared_rows,
    coalesce(came, 0) AS actual_rows, coalesce(declared_rows = actual_rows, false) AS counts_match
FROM markers LEFT JOIN (
    SELECT partition_id, marker_offset AS msg_offset, count(*) AS came FROM records GROUP BY 1, 2
) USING (partition_id, msg_offset)
"""

IMPORT_FRESHNESS_ALERTS = f"""
{_FRAMED_IMPORTS_CTE}
SELECT table_name, DATE '2025-06-17' AS check_date,
    'Table ' || table_name || ' has no import dated 2025-06-17.' AS message
FROM (
    (SELECT j->>'table' AS table_name FROM markers UNION SELECT 'shop.returns')
    EXCEPT SELECT j->>'table' FROM markers WHERE (j->>'import_date') = '2025-06-17'
) WHERE table_name IS NOT NULL
"""

IMPORT_SEND_TO_WAREHOUSE = f"""
SELECT {try_cast_integer("transaction_id[2:]")} AS sale_id, item AS product,
    if(isnan(total_spent), NULL, total_spent) AS amount, sale_location AS region,
    'customer.sales' AS table_name, transaction_date AS last_import_date,
    count(*) OVER (PARTITION BY transaction_date) AS declared_rows,
    TIMESTAMP '2025-06-17 12:00:00' AS load_timestamp, 'Import completed' AS import_comment
FROM ({retail.RETAIL_STANDARDIZE})
"""
