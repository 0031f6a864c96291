"""DuckDB reference queries for the sales jobs."""

_VALID_DATE_PREDICATE = r"""(
    regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
    AND try_cast(order_date AS DATE) IS NOT NULL)"""

_SALES_CTE = f"""
WITH sales AS (
    SELECT try_cast(order_date AS DATE) AS order_date, product, category, country, quantity, unit_price, sales_rep,
           round(try_cast((quantity * unit_price)::VARCHAR AS DECIMAL(38, 20)), 2)::DECIMAL(18, 2) AS amount
    FROM (FROM sales_raw WHERE COLUMNS(*) IS NOT NULL AND {_VALID_DATE_PREDICATE} AND isfinite(unit_price)))"""

VALID_SALES_SQL = (
    f"{_SALES_CTE} SELECT * EXCLUDE (amount), amount::DOUBLE AS total_amount FROM sales"
)

REJECTED_SALES_SQL = f"""
SELECT * REPLACE (if(isfinite(unit_price), unit_price, NULL) AS unit_price)
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN order_date IS NULL THEN 'null_order_date' WHEN NOT {_VALID_DATE_PREDICATE} THEN 'bad_order_date' END,
        if(product IS NULL, 'null_product', NULL),
        if(category IS NULL, 'null_category', NULL),
        if(country IS NULL, 'null_country', NULL),
        if(quantity IS NULL, 'null_quantity', NULL),
        CASE WHEN unit_price IS NULL THEN 'null_unit_price' WHEN NOT isfinite(unit_price) THEN 'bad_unit_price' END,
        if(sales_rep IS NULL, 'null_sales_rep', NULL)) AS reasons
    FROM sales_raw)
WHERE reasons <> ''"""

SALES_2025_SQL = f"""{_SALES_CTE}
SELECT date_trunc('month', order_date)::DATE AS order_month, category, country, count(*) AS n_sales,
       sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue, count(DISTINCT product) AS n_products,
       avg(unit_price) AS avg_price, min(unit_price) AS min_price, max(unit_price) AS max_price
FROM sales WHERE year(order_date) = 2025 AND quantity > 0 GROUP BY ALL"""

TOP_PRODUCTS_SQL = f"""{_SALES_CTE},
totals AS (SELECT country, product, sum(quantity)::BIGINT AS units, sum(amount) AS total FROM sales GROUP BY ALL)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY total DESC, product))::INT AS place, product, units,
       total::DOUBLE AS revenue, total / nullif(sum(total) OVER (PARTITION BY country), 0) AS revenue_share
FROM totals QUALIFY place <= 5"""

REP_RANKING_SQL = f"""{_SALES_CTE},
totals AS (
    SELECT date_trunc('quarter', order_date)::DATE AS order_quarter, sales_rep, count(*) AS n_sales,
           count(DISTINCT country) AS n_countries, sum(amount) AS total
    FROM sales GROUP BY ALL),
ranked AS (
    SELECT * EXCLUDE (total), total::DOUBLE AS revenue,
           rank() OVER (PARTITION BY order_quarter ORDER BY total DESC) AS place
    FROM totals)
SELECT own.*, earlier.place AS previous_place
FROM ranked own LEFT JOIN ranked earlier
    ON earlier.sales_rep = own.sales_rep AND earlier.order_quarter + INTERVAL 3 MONTH = own.order_quarter"""

SUBTOTALS_SQL = f"""{_SALES_CTE}
SELECT order_year, category, country, count(*) AS n_sales, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT sales_rep) AS n_reps
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales)
GROUP BY CUBE (order_year, category, country) HAVING count(*) > 0"""

MONTHLY_TREND_SQL = f"""{_SALES_CTE},
totals AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sum(amount) AS total
    FROM sales GROUP BY ALL),
calendar AS (SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM totals),
grid AS (
    SELECT category, unnest((FROM calendar))::DATE AS order_month
    FROM (SELECT DISTINCT category FROM totals)),
filled AS (
    SELECT category, order_month, coalesce(total, 0) AS total
    FROM grid LEFT JOIN totals USING (category, order_month))
SELECT category, order_month, total::DOUBLE AS revenue,
       (total - lag(total) OVER trend) / nullif(abs(lag(total) OVER trend), 0) AS growth,
       (sum(total) OVER (PARTITION BY category, year(order_month) ORDER BY order_month))::DOUBLE AS ytd_revenue
FROM filled WINDOW trend AS (PARTITION BY category ORDER BY order_month)"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
               count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct FROM {table}"""
    for table, column, data_type in [
        ("sales_raw", "order_date", "string"),
        ("sales_raw", "product", "string"),
        ("sales_raw", "category", "string"),
        ("sales_raw", "country", "string"),
        ("sales_raw", "quantity", "int"),
        ("sales_raw", "unit_price", "double"),
        ("sales_raw", "sales_rep", "string"),
        ("kb_articles", "article_id", "bigint"),
        ("kb_articles", "content", "string"),
    ]
)

ROW_COUNTS_SQL = """
SELECT 'sales_raw' AS table_name, count(*) AS n_rows FROM sales_raw
UNION ALL SELECT 'kb_articles', count(*) FROM kb_articles"""
