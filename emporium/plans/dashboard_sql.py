"""DuckDB SQL stating what each dashboard dataset returns, over the raw tables.

Null group keys are left out and all-null sums are 0, as on the dashboard.
Revenue uses the literal join on the currency code alone.
"""

from emporium.plans.sql_parts import CUSTOMER_AGES, PURCHASE_METRICS, age_group, mdy, money

GENDER_DISTRIBUTION_SQL = """
SELECT gender, count(*) AS customers,
       count(*) * 100.0 / (SELECT count(*) FROM shoppers WHERE gender IS NOT NULL) AS percentage
FROM shoppers WHERE gender IS NOT NULL GROUP BY gender
"""

AGE_DISTRIBUTION_SQL = f"""
SELECT age::INT AS age, count(*) AS customers FROM {CUSTOMER_AGES} c
WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""

CUSTOMER_PURCHASE_METRICS_SQL = f"SELECT * FROM {PURCHASE_METRICS} m"


def _histogram(value: str) -> str:
    return f"""
WITH v AS (SELECT {value}::DOUBLE AS x FROM {PURCHASE_METRICS} m),
     s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
     b AS (
        SELECT CASE WHEN s.hi = s.lo THEN 1
                    WHEN v.x = s.hi THEN 20
                    ELSE least(floor((v.x - s.lo) / ((s.hi - s.lo) / 20.0)) + 1, 20) END::INT AS bin,
               s.lo, s.hi
        FROM v, s)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 20.0) AS lo, lo + bin * ((hi - lo) / 20.0) AS hi,
       count(*) AS customers
FROM b GROUP BY bin, b.lo, b.hi ORDER BY bin
"""


AOV_HISTOGRAM_SQL = _histogram("aov")
FREQUENCY_HISTOGRAM_SQL = _histogram("purchase_frequency")

PREFERRED_PRODUCTS_SQL = """
SELECT g.product_name, count(*) AS line_count
FROM order_lines o JOIN goods g ON o.product_key = g.product_key
GROUP BY g.product_name ORDER BY line_count DESC, g.product_name LIMIT 20
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT m.customer_key, m.purchase_frequency, m.quantity, m.aov, {age_group('c.age')} AS age_group, c.gender
FROM {PURCHASE_METRICS} m LEFT JOIN {CUSTOMER_AGES} c ON m.customer_key = c.customer_key
"""

CUSTOMER_SEGMENTS_POSITIONAL_SQL = f"""
WITH m AS (SELECT *, row_number() OVER (ORDER BY customer_key) AS i FROM {PURCHASE_METRICS} x),
     c AS (SELECT row_number() OVER (ORDER BY customer_key) AS i, gender, {age_group('age')} AS age_group
           FROM {CUSTOMER_AGES} y)
SELECT m.customer_key, m.purchase_frequency, m.quantity, m.aov, c.age_group, c.gender
FROM m LEFT JOIN c ON m.i = c.i
"""

REVENUE_TREND_SQL = f"""
SELECT year({mdy('o.order_date')})::INT AS order_year, coalesce(sum(o.quantity * e.exchange), 0) AS revenue
FROM order_lines o JOIN fx_rates e ON o.currency_code = e.currency
WHERE {mdy('o.order_date')} IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

PRODUCT_REVENUE_SQL = """
SELECT g.product_name, coalesce(sum(o.quantity * e.exchange), 0) AS revenue
FROM order_lines o JOIN fx_rates e ON o.currency_code = e.currency
LEFT JOIN goods g ON o.product_key = g.product_key
WHERE g.product_name IS NOT NULL
GROUP BY g.product_name ORDER BY revenue DESC, g.product_name
"""

STORE_COUNTRY_REVENUE_SQL = """
SELECT st.country, coalesce(sum(o.quantity * e.exchange), 0) AS revenue
FROM order_lines o JOIN fx_rates e ON o.currency_code = e.currency
LEFT JOIN shops st ON o.store_key = st.store_key
WHERE st.country IS NOT NULL
GROUP BY st.country ORDER BY revenue DESC, st.country
"""

GEO_REVENUE_SQL = STORE_COUNTRY_REVENUE_SQL

CURRENCY_REVENUE_SQL = """
SELECT o.currency_code, coalesce(sum(o.quantity * e.exchange), 0) AS revenue
FROM order_lines o JOIN fx_rates e ON o.currency_code = e.currency
GROUP BY o.currency_code ORDER BY o.currency_code
"""

PRODUCT_POPULARITY_SQL = """
WITH u AS (
    SELECT g.product_name, coalesce(sum(o.quantity), 0)::BIGINT AS quantity
    FROM order_lines o LEFT JOIN goods g ON o.product_key = g.product_key
    WHERE g.product_name IS NOT NULL GROUP BY g.product_name),
r AS (SELECT *, row_number() OVER (ORDER BY quantity DESC, product_name) AS rk, count(*) OVER () AS n FROM u)
SELECT product_name, quantity, 'Most Popular' AS popularity FROM r WHERE rk <= 10
UNION ALL
SELECT product_name, quantity, 'Least Popular' AS popularity FROM r WHERE rk > n - 10
"""

PRODUCT_MARGINS_SQL = f"""
WITH p AS (SELECT product_key, product_name, brand, {money('unit_cost_usd')} AS unit_cost_usd,
                  {money('unit_price_usd')} AS unit_price_usd FROM goods)
SELECT *, CASE WHEN unit_price_usd <> 0
               THEN (unit_price_usd - unit_cost_usd)::DOUBLE / unit_price_usd::DOUBLE * 100 END AS profit_margin
FROM p ORDER BY profit_margin DESC NULLS LAST, product_key
"""

BRAND_MARGIN_STACK_SQL = f"""
SELECT brand, coalesce(sum(profit_margin), 0) AS total_margin
FROM ({PRODUCT_MARGINS_SQL}) m WHERE brand IS NOT NULL GROUP BY brand
"""

CATEGORY_UNITS_SQL = """
SELECT g.category, g.subcategory, coalesce(sum(o.quantity), 0)::BIGINT AS quantity
FROM order_lines o LEFT JOIN goods g ON o.product_key = g.product_key
WHERE g.category IS NOT NULL AND g.subcategory IS NOT NULL
GROUP BY g.category, g.subcategory ORDER BY quantity DESC, g.category, g.subcategory
"""

STORE_COHORT_PERFORMANCE_SQL = f"""
SELECT year({mdy('st.open_date')})::INT AS open_year,
       coalesce(sum(o.quantity * e.exchange), 0) AS revenue,
       coalesce(sum(o.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(coalesce(st.square_meters, 0)), 0)::DOUBLE AS square_metres
FROM order_lines o JOIN fx_rates e ON o.currency_code = e.currency
LEFT JOIN shops st ON o.store_key = st.store_key
WHERE year({mdy('st.open_date')}) IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def _refresh_counts() -> str:
    datasets = {
        "gender_distribution": GENDER_DISTRIBUTION_SQL,
        "age_distribution": AGE_DISTRIBUTION_SQL,
        "customer_purchase_metrics": CUSTOMER_PURCHASE_METRICS_SQL,
        "aov_histogram": AOV_HISTOGRAM_SQL,
        "frequency_histogram": FREQUENCY_HISTOGRAM_SQL,
        "preferred_products": PREFERRED_PRODUCTS_SQL,
        "customer_segments": CUSTOMER_SEGMENTS_SQL,
        "revenue_trend": REVENUE_TREND_SQL,
        "product_revenue": PRODUCT_REVENUE_SQL,
        "store_country_revenue": STORE_COUNTRY_REVENUE_SQL,
        "currency_revenue": CURRENCY_REVENUE_SQL,
        "product_popularity": PRODUCT_POPULARITY_SQL,
        "product_margins": PRODUCT_MARGINS_SQL,
        "brand_margin_stack": BRAND_MARGIN_STACK_SQL,
        "category_units": CATEGORY_UNITS_SQL,
        "store_cohort_performance": STORE_COHORT_PERFORMANCE_SQL,
        "geo_revenue": GEO_REVENUE_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dataset, count(*) AS rows_written FROM ({sql}) d" for name, sql in datasets.items()
    )


# Row counts of the seventeen dataset tables written by a dashboard refresh.
REFRESH_DASHBOARD_SQL = _refresh_counts()
