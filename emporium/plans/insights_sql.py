"""DuckDB SQL stating what each money insight returns, over the raw tables."""

from emporium.plans.sql_parts import CUSTOMER_AGES, age_band, mdy, money

# Products with their unit price and cost read from the money text.
PRICES = f"(SELECT product_key, {money('unit_price_usd')} AS price, {money('unit_cost_usd')} AS cost FROM goods)"

# Usable dated rates: readable date, known value, repeats once.
DATED_RATES = f"""(
    SELECT DISTINCT currency, {mdy('rate_date')} AS d, exchange FROM fx_rates
    WHERE {mdy('rate_date')} IS NOT NULL AND exchange IS NOT NULL)"""

INTEGRATED_SALES_SQL = f"""
SELECT o.order_number, o.line_item, {mdy('o.order_date')} AS order_date,
       year({mdy('o.order_date')})::INT AS order_year,
       o.customer_key, c.country AS customer_country, o.product_key, g.product_name, g.brand, g.category,
       o.store_key, st.country AS store_country, o.quantity, o.currency_code,
       (o.quantity * p.price)::DECIMAL(20,2) AS revenue_usd,
       (o.quantity * (p.price - p.cost))::DECIMAL(20,2) AS profit_usd
FROM order_lines o
LEFT JOIN shoppers c ON o.customer_key = c.customer_key
LEFT JOIN goods g ON o.product_key = g.product_key
LEFT JOIN {PRICES} p ON o.product_key = p.product_key
LEFT JOIN shops st ON o.store_key = st.store_key
"""

CONVERTED_LINES = f"""(
    SELECT l.*, r.exchange AS rate, l.revenue_usd::DOUBLE * r.exchange AS revenue_local
    FROM (SELECT o.order_number, o.line_item, {mdy('o.order_date')} AS order_date, o.currency_code,
                 (o.quantity * p.price)::DECIMAL(20,2) AS revenue_usd
          FROM order_lines o LEFT JOIN {PRICES} p ON o.product_key = p.product_key) l
    ASOF LEFT JOIN {DATED_RATES} r ON l.currency_code = r.currency AND l.order_date >= r.d)"""

CONVERT_CURRENCY_SQL = f"SELECT * FROM {CONVERTED_LINES} x"

EXCHANGE_RATE_IMPACT_SQL = f"""
WITH first AS (SELECT currency, arg_min(exchange, d) AS first_rate FROM {DATED_RATES} r GROUP BY currency)
SELECT x.currency_code, year(x.order_date)::INT AS order_year,
       sum(x.revenue_local) AS revenue_local,
       sum(x.revenue_usd::DOUBLE * f.first_rate) AS revenue_at_first_rate,
       sum(x.revenue_local) - sum(x.revenue_usd::DOUBLE * f.first_rate) AS impact
FROM {CONVERTED_LINES} x LEFT JOIN first f ON x.currency_code = f.currency
WHERE x.revenue_local IS NOT NULL AND x.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

SEASONAL_TRENDS_SQL = f"""
WITH m AS (
    SELECT year({mdy('o.order_date')})::INT AS order_year, month({mdy('o.order_date')})::INT AS order_month,
           coalesce(sum(o.quantity), 0)::BIGINT AS units,
           coalesce(sum(o.quantity * p.price), 0)::DOUBLE AS revenue_usd
    FROM order_lines o LEFT JOIN {PRICES} p ON o.product_key = p.product_key
    WHERE {mdy('o.order_date')} IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue_usd) OVER (PARTITION BY order_year) <> 0
               THEN revenue_usd * 100 / sum(revenue_usd) OVER (PARTITION BY order_year) END AS share_of_year
FROM m ORDER BY 1, 2
"""

STORE_PERFORMANCE_SQL = f"""
SELECT o.store_key, st.country, count(DISTINCT o.order_number) AS orders,
       coalesce(sum(o.quantity), 0)::BIGINT AS units,
       coalesce(sum(o.quantity * p.price), 0)::DOUBLE AS revenue_usd,
       coalesce(st.square_meters, 0)::DOUBLE AS square_metres,
       CASE WHEN coalesce(st.square_meters, 0) <> 0
            THEN coalesce(sum(o.quantity * p.price), 0)::DOUBLE / coalesce(st.square_meters, 0) END AS revenue_per_sqm
FROM order_lines o JOIN shops st ON o.store_key = st.store_key
LEFT JOIN {PRICES} p ON o.product_key = p.product_key
GROUP BY o.store_key, st.country, st.square_meters ORDER BY o.store_key
"""

MONETARY_AOV_SQL = f"""
SELECT {age_band('c.age')} AS age_group, c.gender, count(DISTINCT o.order_number) AS orders,
       coalesce(sum(o.quantity * p.price), 0)::DOUBLE AS revenue_usd,
       coalesce(sum(o.quantity * p.price), 0)::DOUBLE / count(DISTINCT o.order_number) AS aov_usd
FROM order_lines o JOIN {CUSTOMER_AGES} c ON o.customer_key = c.customer_key
LEFT JOIN {PRICES} p ON o.product_key = p.product_key
GROUP BY 1, 2 ORDER BY 1, 2
"""

PRODUCT_PROFIT_SQL = f"""
WITH l AS (
    SELECT o.product_key, g.product_name, o.quantity, p.price, p.cost
    FROM order_lines o JOIN goods g ON o.product_key = g.product_key
    JOIN {PRICES} p ON o.product_key = p.product_key)
SELECT product_key, product_name, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price), 0)::DOUBLE AS revenue_usd,
       coalesce(sum(quantity * (price - cost)), 0)::DOUBLE AS profit_usd,
       CASE WHEN sum(CASE WHEN price IS NOT NULL AND cost IS NOT NULL THEN quantity * price END) <> 0
            THEN coalesce(sum(quantity * (price - cost)), 0)::DOUBLE * 100
                 / sum(CASE WHEN price IS NOT NULL AND cost IS NOT NULL THEN quantity * price END)::DOUBLE
       END AS margin_pct
FROM l GROUP BY product_key, product_name ORDER BY product_key
"""

STORE_COUNTRY_MONTHLY_SALES_SQL = f"""
SELECT st.country, year({mdy('o.order_date')})::INT AS order_year, month({mdy('o.order_date')})::INT AS order_month,
       count(DISTINCT o.order_number) AS orders, coalesce(sum(o.quantity), 0)::BIGINT AS units,
       coalesce(sum(o.quantity * p.price), 0)::DOUBLE AS revenue_usd
FROM order_lines o JOIN shops st ON o.store_key = st.store_key
LEFT JOIN {PRICES} p ON o.product_key = p.product_key
WHERE {mdy('o.order_date')} IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

TOP_PRODUCTS_BY_STORE_COUNTRY_SQL = """
WITH u AS (
    SELECT st.country, g.product_name, coalesce(sum(o.quantity), 0)::BIGINT AS units
    FROM order_lines o JOIN shops st ON o.store_key = st.store_key
    JOIN goods g ON o.product_key = g.product_key
    GROUP BY st.country, g.product_name),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY units DESC, product_name)::INT AS rank FROM u)
SELECT country, rank, product_name, units FROM r WHERE rank <= 10 ORDER BY country, rank
"""

CUSTOMERS_BY_COUNTRY_GENDER_BAND_SQL = f"""
SELECT country, gender, {age_band('age')} AS age_group, count(*) AS customers
FROM {CUSTOMER_AGES} c GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

DELIVERY_LEAD_TIMES_SQL = f"""
SELECT c.country, year({mdy('o.order_date')})::INT AS order_year, count(*) AS deliveries,
       avg(date_diff('day', {mdy('o.order_date')}, {mdy('o.delivery_date')}))::DOUBLE AS mean_days,
       quantile_cont(date_diff('day', {mdy('o.order_date')}, {mdy('o.delivery_date')}), 0.5)::DOUBLE AS median_days,
       max(date_diff('day', {mdy('o.order_date')}, {mdy('o.delivery_date')}))::INT AS max_days
FROM order_lines o JOIN shoppers c ON o.customer_key = c.customer_key
WHERE {mdy('o.order_date')} IS NOT NULL AND {mdy('o.delivery_date')} IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH m AS (
    SELECT DISTINCT o.customer_key, year({mdy('o.order_date')}) * 12 + month({mdy('o.order_date')}) - 1 AS mon
    FROM order_lines o WHERE {mdy('o.order_date')} IS NOT NULL),
c AS (SELECT customer_key, min(mon) AS first, count(*) AS months FROM m GROUP BY customer_key)
SELECT s.country, floor(c.first / 12)::INT AS first_order_year, count(*) AS buyers,
       count(*) FILTER (WHERE c.months > 1) AS repeat_buyers,
       count(*) FILTER (WHERE c.months > 1) * 100.0 / count(*) AS repeat_rate
FROM c JOIN shoppers s ON c.customer_key = s.customer_key
GROUP BY 1, 2 ORDER BY 1, 2
"""

STORE_REVENUE_PER_SQM_TREND_SQL = f"""
SELECT o.store_key, st.country, year({mdy('o.order_date')})::INT AS order_year,
       coalesce(sum(o.quantity * p.price), 0)::DOUBLE AS revenue_usd,
       coalesce(st.square_meters, 0)::DOUBLE AS square_metres,
       CASE WHEN coalesce(st.square_meters, 0) <> 0
            THEN coalesce(sum(o.quantity * p.price), 0)::DOUBLE / coalesce(st.square_meters, 0) END AS revenue_per_sqm
FROM order_lines o JOIN shops st ON o.store_key = st.store_key
LEFT JOIN {PRICES} p ON o.product_key = p.product_key
WHERE {mdy('o.order_date')} IS NOT NULL
GROUP BY o.store_key, st.country, 3, st.square_meters ORDER BY 1, 3
"""
