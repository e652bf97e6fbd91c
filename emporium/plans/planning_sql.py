"""DuckDB SQL stating what the planning figures return, over the raw tables."""

from emporium.plans.insights_sql import PRICES
from emporium.plans.sql_parts import mdy

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH lines AS (
    SELECT o.customer_key, c.country, o.quantity * p.price AS revenue, date_trunc('month', {mdy('o.order_date')})::DATE AS month
    FROM order_lines o JOIN shoppers c USING (customer_key) LEFT JOIN {PRICES} p USING (product_key)
), customers AS (
    SELECT customer_key, country, coalesce(sum(revenue), 0) AS revenue, min(month) AS first_order_month, max(month) AS last_order_month,
           count(DISTINCT month) AS months_active, year(min(month))::INT AS first_order_year
    FROM lines GROUP BY customer_key, country
)
SELECT customer_key, country, revenue::DOUBLE AS revenue_usd, first_order_month, last_order_month, months_active, first_order_year,
       count(*) OVER (PARTITION BY country, first_order_year) AS cohort_customers,
       (sum(revenue) OVER (PARTITION BY country, first_order_year))::DOUBLE AS cohort_revenue_usd
FROM customers
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_number, product_key, product_name FROM order_lines JOIN goods USING (product_key)),
single AS (SELECT product_key, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, a.product_name AS name_a, b.product_name AS name_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY ALL
), total AS (SELECT count(DISTINCT order_number) AS n FROM baskets)
SELECT product_a, product_b, name_a, name_b, a.orders AS orders_a, b.orders AS orders_b, orders_together,
       orders_together / n AS support, orders_together::DOUBLE * n / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.product_key = product_a JOIN single b ON b.product_key = product_b, total
"""

SALES_CUBE_SQL = f"""
SELECT grouping(order_year) = 1 AS all_years, grouping(store_country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       order_year, store_country, category, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * price), 0)::DOUBLE AS revenue_usd
FROM (SELECT o.*, year({mdy('o.order_date')})::INT AS order_year, s.country AS store_country, g.category, p.price
      FROM order_lines o LEFT JOIN shops s USING (store_key) LEFT JOIN goods g USING (product_key) LEFT JOIN {PRICES} p USING (product_key)) l
GROUP BY CUBE (order_year, store_country, category)
HAVING count(*) > 0
"""

STORE_PRODUCT_DEMAND_SQL = f"""
WITH lines AS (
    SELECT store_key, product_key, quantity, {mdy('order_date')} AS day FROM order_lines
    WHERE {mdy('order_date')} IS NOT NULL AND store_key IN (SELECT store_key FROM shops) AND product_key IN (SELECT product_key FROM goods)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS month FROM lines
), pairs AS (SELECT store_key, product_key, max(day) AS last_order_date FROM lines GROUP BY 1, 2),
sold AS (SELECT store_key, product_key, date_trunc('month', day) AS month, coalesce(sum(quantity), 0) AS units FROM lines GROUP BY ALL)
SELECT store_key, product_key, sum(coalesce(units, 0))::BIGINT AS units, count(*) FILTER (units > 0) AS months_sold,
       avg(coalesce(units, 0)) AS mean_units, stddev_pop(coalesce(units, 0)) AS stddev_units, last_order_date
FROM pairs CROSS JOIN months LEFT JOIN sold USING (store_key, product_key, month) GROUP BY store_key, product_key, last_order_date
"""

EXPANSION_REGIONS_SQL = f"""
WITH spent AS (
    SELECT c.country, c.state, o.quantity * p.price AS revenue,
           CASE WHEN o.store_key = 0 THEN 'online' WHEN s.country = c.country AND s.state = c.state THEN 'local' ELSE 'away' END AS place
    FROM order_lines o JOIN shoppers c USING (customer_key) LEFT JOIN shops s USING (store_key) LEFT JOIN {PRICES} p USING (product_key)
), regions AS (SELECT country, state FROM shoppers UNION SELECT country, state FROM shops WHERE store_key <> 0)
SELECT country, state,
       (SELECT count(*) FROM shoppers c WHERE c.country = r.country AND c.state = r.state) AS customers,
       (SELECT count(*) FROM shops s WHERE s.country = r.country AND s.state = r.state AND store_key <> 0) AS stores,
       (SELECT coalesce(sum(square_meters), 0)::DOUBLE FROM shops s WHERE s.country = r.country AND s.state = r.state AND store_key <> 0) AS square_metres,
       coalesce(sum(revenue) FILTER (place = 'local'), 0)::DOUBLE AS local_revenue_usd,
       coalesce(sum(revenue) FILTER (place = 'online'), 0)::DOUBLE AS online_revenue_usd,
       coalesce(sum(revenue) FILTER (place = 'away'), 0)::DOUBLE AS away_revenue_usd
FROM regions r LEFT JOIN spent USING (country, state) GROUP BY country, state
"""

FOLLOW_UP_PURCHASES_SQL = f"""
WITH starts AS (
    SELECT customer_key, subcategory, min({mdy('order_date')}) AS day FROM order_lines JOIN goods USING (product_key)
    WHERE {mdy('order_date')} IS NOT NULL GROUP BY ALL
), buyers AS (SELECT subcategory, count(*) AS buyers FROM starts GROUP BY 1)
SELECT a.subcategory AS first_subcategory, b.subcategory AS next_subcategory, any_value(buyers) AS buyers, count(*) AS followers,
       median(b.day::DATE - a.day::DATE)::DOUBLE AS median_days
FROM starts a JOIN starts b ON a.customer_key = b.customer_key AND b.day > a.day JOIN buyers ON buyers.subcategory = a.subcategory
WHERE a.subcategory <> b.subcategory GROUP BY 1, 2
"""
