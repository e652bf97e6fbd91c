"""DuckDB SQL stating what each business question returns, over the raw tables.

Revenue is units times the sum of all rates that the order's currency ever
had; lines in a currency without rates bring none.
"""

from emporium.plans.sql_parts import CUSTOMER_AGES, age_band, mdy

# Order lines with their revenue, as the start of a statement.
VALUED_LINES = """
WITH currency_totals AS (
    SELECT currency AS currency_code, sum(exchange) AS rate_total FROM fx_rates GROUP BY currency
), valued AS (
    SELECT order_lines.*, quantity * rate_total AS revenue FROM order_lines JOIN currency_totals USING (currency_code)
)
"""

GENDER_SHARE_SQL = """
SELECT gender, count(*) * 100.0 / (SELECT count(*) FROM shoppers) AS percentage
FROM shoppers GROUP BY gender
"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total_customers FROM shoppers GROUP BY country
ORDER BY total_customers DESC, country
"""

UNITS_BY_AGE_BAND_PRODUCT_SQL = f"""
SELECT {age_band('c.age')} AS age_group, g.product_name, sum(o.quantity)::BIGINT AS total_quantity
FROM order_lines o
JOIN {CUSTOMER_AGES} c ON o.customer_key = c.customer_key
JOIN goods g ON o.product_key = g.product_key
GROUP BY 1, 2
ORDER BY total_quantity DESC NULLS FIRST, age_group, g.product_name
"""

UNITS_BY_SUBCATEGORY_SQL = """
SELECT g.subcategory, sum(o.quantity)::BIGINT AS total_quantity
FROM order_lines o JOIN goods g ON o.product_key = g.product_key
GROUP BY g.subcategory ORDER BY total_quantity DESC NULLS FIRST, g.subcategory
"""

UNITS_BY_BRAND_SQL = """
SELECT g.brand, sum(o.quantity)::BIGINT AS total_quantity
FROM order_lines o JOIN goods g ON o.product_key = g.product_key
GROUP BY g.brand ORDER BY total_quantity DESC NULLS FIRST, g.brand
"""

SALES_BY_PRODUCT_SQL = f"""{VALUED_LINES}
SELECT product_name, sum(revenue) AS total_sales FROM valued JOIN goods USING (product_key)
GROUP BY product_name ORDER BY total_sales DESC NULLS FIRST, product_name
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product_name, total_sales AS total_revenue FROM ({SALES_BY_PRODUCT_SQL})
ORDER BY total_revenue DESC NULLS FIRST, product_name LIMIT 10
"""

SALES_BY_STORE_COUNTRY_SQL = f"""{VALUED_LINES}
SELECT country, sum(revenue) AS total_sales FROM valued JOIN shops USING (store_key)
GROUP BY country ORDER BY total_sales DESC NULLS FIRST, country
"""

SALES_BY_YEAR_SQL = f"""{VALUED_LINES}
SELECT year({mdy("order_date")})::INT AS order_year, sum(revenue) AS total_sales FROM valued
GROUP BY order_year ORDER BY order_year NULLS LAST
"""

SALES_BY_CURRENCY_SQL = f"""{VALUED_LINES}
SELECT currency_code, sum(revenue) AS total_sales FROM valued
GROUP BY currency_code ORDER BY total_sales DESC NULLS FIRST, currency_code
"""

# Each answer's name, statement, group columns and measure.
ANSWERS = [
    ("gender_share", GENDER_SHARE_SQL, ["gender"], "percentage"),
    ("customers_by_country", CUSTOMERS_BY_COUNTRY_SQL, ["country"], "total_customers"),
    ("units_by_age_band_product", UNITS_BY_AGE_BAND_PRODUCT_SQL, ["age_group", "product_name"], "total_quantity"),
    ("units_by_subcategory", UNITS_BY_SUBCATEGORY_SQL, ["subcategory"], "total_quantity"),
    ("top_products_by_revenue", TOP_PRODUCTS_BY_REVENUE_SQL, ["product_name"], "total_revenue"),
    ("units_by_brand", UNITS_BY_BRAND_SQL, ["brand"], "total_quantity"),
    ("sales_by_store_country", SALES_BY_STORE_COUNTRY_SQL, ["country"], "total_sales"),
    ("sales_by_year", SALES_BY_YEAR_SQL, ["order_year"], "total_sales"),
    ("sales_by_currency", SALES_BY_CURRENCY_SQL, ["currency_code"], "total_sales"),
    ("sales_by_product", SALES_BY_PRODUCT_SQL, ["product_name"], "total_sales"),
]

ALL_ANSWERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS question, {groups[0]}::VARCHAR AS group_1, {groups[1] if len(groups) > 1 else 'NULL'}::VARCHAR AS group_2, "
    f"{value}::DOUBLE AS value FROM ({sql}) AS {name}"
    for name, sql, groups, value in ANSWERS
)
