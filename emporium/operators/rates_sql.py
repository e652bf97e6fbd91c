"""DuckDB SQL stating what the exchange-rate operators return, over the raw tables."""

from emporium.operators.cleaning_sql import CLEAN_SALES_SQL
from emporium.plans.sql_parts import mdy

CURRENCY_RATE_SUMMARY_SQL = """
SELECT currency AS currency_code, sum(exchange) AS rate_sum, count(*) AS rate_rows FROM fx_rates GROUP BY currency
"""

SALES_REVENUE_BASE_SQL = f"""
SELECT s.*, r.rate_sum, r.rate_rows, s.quantity * r.rate_sum AS revenue
FROM ({CLEAN_SALES_SQL}) s JOIN ({CURRENCY_RATE_SUMMARY_SQL}) r ON s.currency_code = r.currency_code
"""

DAILY_RATE_CALENDAR_SQL = f"""
WITH r AS (SELECT DISTINCT currency, {mdy('rate_date')} AS d, exchange FROM fx_rates
           WHERE {mdy('rate_date')} IS NOT NULL AND exchange IS NOT NULL),
     days AS (SELECT currency, unnest(generate_series(min(d), (SELECT max(d) FROM r), INTERVAL 1 DAY))::DATE AS day
              FROM r GROUP BY currency)
SELECT days.currency AS currency_code, days.day AS rate_date, r.exchange AS rate, r.d AS source_date
FROM days ASOF JOIN r ON days.currency = r.currency AND days.day >= r.d
"""
