"""Independent DuckDB reference SQL for the product queries."""

from tidemill.workloads.sql_fragments import select_lines

_PRODUCTS_CTE = f"""
WITH texts AS (
    SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no) AS body
    FROM {select_lines("products")} GROUP BY ALL
), elements AS (
    SELECT file_name, unnest(docs) AS d, generate_subscripts(docs, 1)::INT AS doc_no
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON->'$[*]' AS docs FROM texts)
), documents AS (
    FROM elements QUALIFY bool_and(json_type(d) IS NOT DISTINCT FROM 'OBJECT')
        OVER (PARTITION BY file_name)
), products AS (
    SELECT file_name, doc_no, d->>'name' AS product_name, d->>'type' AS product_type,
        (d->>'price')::DOUBLE AS price, d->>'country' AS country,
        (d->>'available')::BOOLEAN AS available, (d->>'vintage')::BIGINT AS vintage,
        d->>'region' AS region, (d->'grape')::VARCHAR[] AS grape,
        (d->>'$.rating.sommelier')::DOUBLE AS sommelier_rating,
        (d->'$.rating.users')::BIGINT[] AS user_ratings, (d->>'volume')::DOUBLE AS volume,
        (d->>'abv')::DOUBLE AS abv, (d->'tags')::VARCHAR[] AS tags, (d->>'age')::BIGINT AS age
    FROM documents
)
"""

PRODUCT_CATALOG_REFRESH = f"""
{_PRODUCTS_CTE}
SELECT * REPLACE (
    if(product_name = 'Velmora Amber'
        AND row_number() OVER (PARTITION BY product_name ORDER BY file_name, doc_no) = 1,
        2.99, price) AS price
), 100 AS stock
FROM products QUALIFY available IS NOT false
"""

PRODUCTS_PRICE_LIST = f"{_PRODUCTS_CTE} SELECT product_name, price FROM products"

PRODUCTS_TOP_RATED = f"""
{_PRODUCTS_CTE}
SELECT file_name, doc_no, product_name, sommelier_rating, price, country
FROM products WHERE product_type = 'wine' AND sommelier_rating > 4.5
"""

PRODUCTS_MEAN_PRICE_BY_COUNTRY = f"""
{_PRODUCTS_CTE}
SELECT country, avg(price) AS mean_price FROM products WHERE product_type = 'beer' GROUP BY ALL
"""

PRODUCTS_DISTINCT_COUNTRIES = f"""
{_PRODUCTS_CTE} SELECT DISTINCT country FROM products WHERE country IS NOT NULL
"""
