"""DuckDB SQL stating what each quality report returns, over the raw tables."""

from emporium.plans.sql_parts import mdy
from emporium.sources.raw import RAW_SCHEMAS

UNMATCHED_SALES_KEYS_SQL = f"""
SELECT order_number, line_item, file_name, 'unknown_customer' AS problem, customer_key::VARCHAR AS value
FROM order_lines WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM shoppers WHERE customer_key IS NOT NULL)
UNION ALL
SELECT order_number, line_item, file_name, 'unknown_product', product_key::VARCHAR
FROM order_lines WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM goods WHERE product_key IS NOT NULL)
UNION ALL
SELECT order_number, line_item, file_name, 'unknown_store', store_key::VARCHAR
FROM order_lines WHERE store_key IS NULL OR store_key NOT IN (SELECT store_key FROM shops WHERE store_key IS NOT NULL)
UNION ALL
SELECT order_number, line_item, file_name, 'unknown_currency', currency_code
FROM order_lines WHERE currency_code IS NULL OR currency_code NOT IN (SELECT currency FROM fx_rates WHERE currency IS NOT NULL)
UNION ALL
SELECT order_number, line_item, file_name, 'bad_order_date', order_date
FROM order_lines WHERE {mdy('order_date')} IS NULL
"""


def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, count(*) AS rows, "
                f"count({field.name}) AS non_null FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# One row per raw table and column.
TABLE_PROFILE_SQL = _profile_sql()

LANDING_LATENESS_SQL = f"""
WITH l AS (
    SELECT file_name, {mdy('order_date')} AS d,
           CASE WHEN regexp_matches(file_name, 'sales_([0-9]{{4}})_(0[1-9]|1[0-2])')
                THEN try_cast(make_date(regexp_extract(file_name, 'sales_([0-9]{{4}})_(0[1-9]|1[0-2])', 1)::INT,
                                        regexp_extract(file_name, 'sales_([0-9]{{4}})_(0[1-9]|1[0-2])', 2)::INT, 1) AS DATE)
           END AS m
    FROM order_lines),
g AS (SELECT *, (year(m) - year(d)) * 12 + month(m) - month(d) AS lag FROM l)
SELECT file_name, min(m) AS file_month, count(*) AS lines, count(*) FILTER (WHERE lag > 0) AS late_lines,
       coalesce(max(lag) FILTER (WHERE lag > 0), 0)::INT AS max_lag_months,
       count(*) FILTER (WHERE d IS NULL) AS unreadable_dates
FROM g GROUP BY file_name ORDER BY file_name
"""

TRUSTED_SALES_SQL = f"""
WITH sales AS (
    SELECT DISTINCT order_number, line_item, {mdy('order_date')} AS order_date, {mdy('delivery_date')} AS delivery_date, customer_key, store_key,
           product_key, quantity, upper(trim(currency_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS currency_code,
           year({mdy('order_date')})::INT AS order_year
    FROM order_lines
)
SELECT *, nullif(concat_ws(', ',
    CASE WHEN customer_key NOT IN (SELECT customer_key FROM shoppers) THEN 'unknown_customer' END,
    CASE WHEN product_key NOT IN (SELECT product_key FROM goods) THEN 'unknown_product' END,
    CASE WHEN store_key NOT IN (SELECT store_key FROM shops) THEN 'unknown_store' END,
    CASE WHEN currency_code IS NULL OR currency_code NOT IN (SELECT currency FROM fx_rates) THEN 'unknown_currency' END,
    CASE WHEN order_date IS NULL THEN 'bad_order_date' END,
    CASE WHEN quantity IS NULL THEN 'missing_quantity' END), '') AS problems
FROM sales
"""
