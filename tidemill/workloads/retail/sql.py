"""Independent reference implementations of the retail queries in DuckDB SQL."""

from tidemill.workloads.sql_fragments import (
    try_cast_double,
    cast_decimal,
    try_cast_date,
    round_quotient,
)

_TEXT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "payment_method",
    "sale_location",
)
_NUMERIC_COLUMNS = ("price_per_unit", "quantity", "total_spent")
_TOTAL_SPENT_DECIMAL = cast_decimal("total_spent")


def _standardize_text(name: str) -> str:
    return f"if(lower(trim({name}, ' ')) IN ('', 'null', 'na', 'none'), NULL, {name}) AS {name}"


def _standardize_number(name: str) -> str:
    return f"if(trim({name}, ' ') = 'NaN', 'NaN'::DOUBLE, {try_cast_double(name)}) AS {name}"


def _fill_from_total(name: str, divisor: str, places: int) -> str:
    quotient = round_quotient(_TOTAL_SPENT_DECIMAL, cast_decimal(divisor), places)
    return f"coalesce({name}, if(isnan(total_spent + {divisor}), NULL, {quotient})) AS {name}"


def _build_repair_query(source: str) -> str:
    return f"""
    SELECT * REPLACE ({_fill_from_total("price_per_unit", "quantity", 2)}) FROM (
        SELECT * EXCLUDE (peer)
            REPLACE (coalesce(item, peer) AS item, {_fill_from_total("quantity", "price_per_unit", 0)})
        FROM {source} LEFT JOIN (
            SELECT category, price_per_unit, min(item) AS peer
            FROM {source} WHERE NOT isnan(price_per_unit) GROUP BY ALL
        ) USING (category, price_per_unit)
    )
    """


def _build_null_profile_query(stage: str, name: str) -> str:
    nan_count = (
        f"count(*) FILTER (isnan({name}))"
        if name in _NUMERIC_COLUMNS
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name,
        count(*) FILTER ({name} IS NULL) AS null_count, {nan_count} AS nan_count
    FROM {stage}
    """


def _build_report_query(
    name: str, label: str, amount: str, order_by: str, places: str = "place"
) -> str:
    return f"""
    SELECT '{name}' AS report, row_number() OVER (ORDER BY {order_by}, {label})::INT AS place,
        {label} AS label, ({amount})::DOUBLE AS amount
    FROM clean GROUP BY {label} QUALIFY place <= {places}
    """


RETAIL_STANDARDIZE = f"""
SELECT * REPLACE (
    {", ".join(map(_standardize_text, _TEXT_COLUMNS))}, {", ".join(map(_standardize_number, _NUMERIC_COLUMNS))},
    {try_cast_date("transaction_date")} AS transaction_date,
    CASE WHEN lower(trim(discount_applied, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(discount_applied, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS discount_applied
) FROM retail_transactions
"""

_IS_COMPLETE = "item IS NOT NULL AND NOT isnan(price_per_unit + quantity + total_spent)"

_CLEANING_STAGES_CTE = f"""
WITH typed AS ({RETAIL_STANDARDIZE}), repaired AS ({_build_repair_query("typed")}),
    clean AS (FROM repaired WHERE {_IS_COMPLETE})
"""

RETAIL_CLEAN_SALES = f"{_CLEANING_STAGES_CTE} FROM clean"

RETAIL_REPAIR_UNTIL_STABLE = f"""
{_CLEANING_STAGES_CTE}, twice AS ({_build_repair_query("repaired")}), thrice AS ({_build_repair_query("twice")})
FROM thrice WHERE {_IS_COMPLETE}
"""

RETAIL_NULL_PROFILE = _CLEANING_STAGES_CTE + "UNION ALL".join(
    _build_null_profile_query(stage, name)
    for stage in ("typed", "clean")
    for name in (
        *_TEXT_COLUMNS,
        *_NUMERIC_COLUMNS,
        "transaction_date",
        "discount_applied",
    )
)

RETAIL_RESTORED_VALUES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM ({RETAIL_STANDARDIZE})),
    pairs AS (SELECT a, b FROM numbered a JOIN ({_build_repair_query("numbered")}) b USING (n))
SELECT a.transaction_id, 'item' AS column_name, b.item AS restored_text,
    NULL::DOUBLE AS restored_number
FROM pairs WHERE a.item IS NULL AND b.item IS NOT NULL
UNION ALL SELECT a.transaction_id, 'quantity', NULL, b.quantity
FROM pairs WHERE a.quantity IS NULL AND b.quantity IS NOT NULL
UNION ALL SELECT a.transaction_id, 'price_per_unit', NULL, b.price_per_unit
FROM pairs WHERE a.price_per_unit IS NULL AND b.price_per_unit IS NOT NULL
"""

RETAIL_RECOVERABLE_TOTALS = f"""
SELECT transaction_id, price_per_unit, quantity FROM ({RETAIL_STANDARDIZE})
WHERE total_spent IS NULL AND price_per_unit IS NOT NULL AND quantity IS NOT NULL
"""

RETAIL_DROP_REPORT = f"""
{_CLEANING_STAGES_CTE}
SELECT count(*) AS rows_before, count(*) FILTER ({_IS_COMPLETE}) AS rows_after,
    rows_before - rows_after AS rows_dropped, rows_dropped / nullif(rows_before, 0) AS dropped_share
FROM repaired
"""

RETAIL_CALENDAR_FEATURES = f"""
{_CLEANING_STAGES_CTE}
SELECT transaction_id, transaction_date, total_spent, dayname(transaction_date) AS day_of_week,
    monthname(transaction_date) AS transaction_month, isodow(transaction_date)::INT AS weekday_num,
    month(transaction_date)::INT AS month_num
FROM clean
"""

RETAIL_CUSTOMER_LIFETIME_VALUE = f"""
{_CLEANING_STAGES_CTE}
SELECT customer_id, sum({_TOTAL_SPENT_DECIMAL})::DOUBLE AS lifetime_value,
    rank() OVER (ORDER BY sum({_TOTAL_SPENT_DECIMAL}) DESC) AS value_rank
FROM clean GROUP BY customer_id
"""

RETAIL_KEYED_SAMPLE = """
SELECT * FROM retail_transactions
WHERE ('0x' || md5(concat_ws(':', '42', transaction_id))[:8])::BIGINT < 0.01 * 4294967296
"""

_UNITS = f"sum({cast_decimal('quantity')})"
_SPEND = f"sum({_TOTAL_SPENT_DECIMAL})"
_MEAN = f"({_SPEND} * 1000000) / count(*) / 1000000"
_TICKET = round_quotient(_SPEND, "count(*)", 2)

RETAIL_SALES_REPORT = _CLEANING_STAGES_CTE + "UNION ALL".join(
    [
        _build_report_query(
            "top_categories", "category", _UNITS, f"{_UNITS} DESC", "5"
        ),
        _build_report_query(
            "top_customers", "customer_id", _SPEND, f"{_SPEND} DESC", "10"
        ),
        _build_report_query(
            "ticket_by_payment", "payment_method", _TICKET, f"{_MEAN} DESC"
        ),
        _build_report_query(
            "ticket_by_location", "sale_location", _TICKET, f"{_MEAN} DESC"
        ),
        _build_report_query(
            "spend_by_weekday",
            "dayname(transaction_date)",
            _MEAN,
            "min(isodow(transaction_date))",
        ),
        _build_report_query(
            "spend_by_month",
            "monthname(transaction_date)",
            _MEAN,
            "min(month(transaction_date))",
        ),
    ]
)
