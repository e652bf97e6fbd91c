"""DuckDB SQL stating what the loading jobs return, over the raw tables."""

from emporium.operators.cleaning_sql import CLEAN_SALES_SQL
from emporium.plans.sql_parts import mdy

LOAD_RETAIL_WAREHOUSE_SQL = """
SELECT 'sales' AS table_name, count(*) AS rows_written FROM order_lines
UNION ALL SELECT 'customers', count(*) FROM shoppers
UNION ALL SELECT 'products', count(*) FROM goods
UNION ALL SELECT 'stores', count(*) FROM shops
UNION ALL SELECT 'rates', count(*) FROM fx_rates
"""

ASSIGN_SURROGATE_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY order_number, line_item) AS id, * FROM ({CLEAN_SALES_SQL}) s
"""

RESUME_WAREHOUSE_LOAD_SQL = f"""
SELECT order_number, line_item, {mdy('order_date')} AS order_date, {mdy('delivery_date')} AS delivery_date,
       customer_key, store_key, product_key, quantity, currency_code, year({mdy('order_date')})::INT AS order_year,
       file_name
FROM order_lines
"""
