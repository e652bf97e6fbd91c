"""DuckDB SQL stating what each cleaner returns, over the raw tables."""

from emporium.plans.sql_parts import age, mdy, money

CLEAN_SALES_SQL = f"""
SELECT order_number, line_item, {mdy('order_date')} AS order_date, {mdy('delivery_date')} AS delivery_date,
       customer_key, store_key, product_key, quantity, currency_code, year({mdy('order_date')})::INT AS order_year
FROM order_lines
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_key, gender, name, city, state, country, continent, {mdy('birthday')} AS birthday,
       {age(mdy('birthday'))}::INT AS age, concat_ws(', ', city, state, country) AS location
FROM shoppers
"""


def _clean_products(keep_point: bool) -> str:
    return f"""
SELECT product_key, product_name, brand, color, {money('unit_cost_usd', keep_point)} AS unit_cost_usd,
       {money('unit_price_usd', keep_point)} AS unit_price_usd, subcategory_key, subcategory, category_key, category
FROM goods
"""


CLEAN_PRODUCTS_SQL = _clean_products(True)
CLEAN_PRODUCTS_POINT_STRIPPED_SQL = _clean_products(False)

CLEAN_STORES_SQL = f"""
SELECT store_key, country, state, try_cast(coalesce(square_meters, 0) AS DECIMAL(10,2)) AS square_metres,
       {mdy('open_date')} AS open_date, year({mdy('open_date')})::INT AS open_year
FROM shops
"""

CLEAN_RATES_SQL = f"SELECT {mdy('rate_date')} AS rate_date, currency AS currency_code, exchange FROM fx_rates"
