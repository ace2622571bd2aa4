"""DuckDB reference SQL for the financial queries."""

from tidemill.workloads.sql_fragments import (
    try_cast_double,
    cast_decimal,
    select_lines,
    round_quotient,
    try_cast_integer,
)

_YEARLY_STATEMENTS = f"""(
SELECT file_name, line_no, string_split(line_text, ',') AS f,
    {try_cast_integer("f[1]", "INT")} AS fiscal_year, {try_cast_double("f[7]")} AS net_profit,
    {cast_decimal(try_cast_double("f[2]"))} + {cast_decimal(try_cast_double("f[3]"))} AS sales,
    string_split(first(line_text) OVER in_file, ',') AS header
FROM {select_lines("financials")} WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY row_number() OVER in_file > 1 AND fiscal_year IS NOT NULL
)"""

FINANCIALS_NORMALIZE_COLUMNS = f"""
SELECT file_name, line_no, field_no, fiscal_year,
    trim(regexp_replace(lower(translate(header[field_no], ' ().', '___')), '_+', '_', 'g'), '_')
        AS measure,
    {try_cast_double("f[field_no]")} AS amount
FROM (SELECT *, unnest(range(2, 13))::INT AS field_no FROM {_YEARLY_STATEMENTS})
"""

FINANCIALS_PROFIT_BANDS = f"""
SELECT file_name,
    CASE WHEN net_profit > 5000 THEN 'high' WHEN net_profit > 1000 THEN 'medium'
        WHEN net_profit > 0 THEN 'low' WHEN net_profit = 0 THEN 'zero'
        WHEN net_profit < 0 THEN 'loss' END AS profit_band,
    count(*) AS year_count, {round_quotient("sum(sales)", "count(sales)", 2)} AS mean_total_sales
FROM {_YEARLY_STATEMENTS} GROUP BY ALL
"""

FINANCIALS_PROFIT_GROWTH = f"""
SELECT *, ({cast_decimal("net_profit")} - {cast_decimal("previous_profit")})::DOUBLE AS profit_change,
    rank() OVER (PARTITION BY file_name ORDER BY profit_change DESC)::INT AS growth_rank
FROM (
    SELECT file_name, line_no, fiscal_year, net_profit,
        lag(net_profit) OVER (PARTITION BY file_name ORDER BY fiscal_year, line_no)
            AS previous_profit
    FROM {_YEARLY_STATEMENTS}
)
"""
