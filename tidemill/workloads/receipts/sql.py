"""Independent DuckDB reference SQL for the receipt queries."""

from tidemill.workloads.sql_fragments import (
    cast_decimal,
    try_cast_timestamp,
    extract_json_integer,
    select_json_objects,
)

_ITEMS_QUERY = f"""
SELECT partition_id, msg_offset, arrived_at, item_no::INT AS item_no,
    j->>'store_name' AS store_name, j->>'check_id' AS check_id,
    {try_cast_timestamp("(j->>'timestamp')")} AS ts,
    item->>'category' AS category, item->>'item_name' AS item_name,
    (item->>'price')::DOUBLE AS price, {extract_json_integer("item", "quantity", "INT")} AS quantity,
    price * quantity AS item_total
FROM (
    SELECT *, unnest(j->'$.items[*]') AS item, generate_subscripts(j->'$.items[*]', 1) AS item_no
    FROM {select_json_objects("receipt_messages", "payload")}
)
"""

_ITEM_REVENUE_SUBQUERY = (
    f"(SELECT *, {cast_decimal('price')} * quantity AS revenue FROM ({_ITEMS_QUERY}))"
)

_SALE_LINES_SUBQUERY = f"""(
SELECT *, time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, arrived_at) AS batch_start
FROM {_ITEM_REVENUE_SUBQUERY} WHERE ts IS NOT NULL
)"""

RECEIPT_ITEMS_STREAM = f"SELECT * EXCLUDE (arrived_at) FROM ({_ITEMS_QUERY})"

RECEIPT_LARGE_TOTALS = f"""
SELECT check_id, store_name, ts, sum(revenue)::DOUBLE AS check_total
FROM {_ITEM_REVENUE_SUBQUERY} GROUP BY ALL HAVING sum(revenue) > 500
"""

RECEIPT_TOP_STORES_PER_WINDOW = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY sum(revenue) DESC, store_name)::INT
        AS place,
    store_name, sum(revenue)::DOUBLE AS store_revenue
FROM {_SALE_LINES_SUBQUERY} GROUP BY window_start, store_name QUALIFY place <= 5
"""

RECEIPT_POPULAR_ITEMS_PER_WINDOW = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, category, item_name)::INT
        AS place,
    category, item_name, count(*) AS line_count
FROM {_SALE_LINES_SUBQUERY} GROUP BY window_start, category, item_name QUALIFY place <= 10
"""

# The archived log is consumed in a single batch, so no rows are dropped as late data.
RECEIPT_REVENUE_CLOSED_WINDOWS = f"""
WITH lines AS {_SALE_LINES_SUBQUERY}
SELECT window_start, store_name, count(*) AS line_count, sum(revenue)::DOUBLE AS store_revenue
FROM lines WHERE window_start + INTERVAL 20 SECOND <= (SELECT max(ts) FROM lines) GROUP BY ALL
"""

RECEIPT_REPORTS_STREAM = f"""
WITH lines AS {_SALE_LINES_SUBQUERY}, figures AS (
    SELECT batch_start, 'top_stores' AS report, window_start AS report_time, store_name,
        sum(revenue) AS amount
    FROM lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_start, 'large_receipts' AS report, ts AS report_time, check_id, store_name,
        sum(revenue) AS amount
    FROM lines GROUP BY ALL HAVING amount > 500
    UNION ALL BY NAME
    SELECT batch_start, 'popular_items' AS report, window_start AS report_time, category,
        item_name, count(*) AS amount
    FROM lines GROUP BY ALL
)
SELECT batch_start, report,
    row_number() OVER (
        PARTITION BY batch_start, report
        ORDER BY report_time, amount DESC, check_id, store_name, category, item_name
    )::INT AS place,
    report_time, store_name, check_id, category, item_name, amount::DOUBLE AS amount
FROM figures QUALIFY place <= if(report = 'top_stores', 5, 10)
"""
