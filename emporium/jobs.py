"""One entry point per analysis, taking ``(spark, folder)``.

``folder`` holds the raw tables as ``<name>.parquet``. Each job reads only
what its analysis needs and returns a lazy DataFrame; nothing runs until the
caller acts on it, except for loaders, which write their tables first.
Loaders write to the session's catalog (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emporium.operators.rates import currency_rate_summary as _rate_summary
from emporium.operators.rates import daily_rate_calendar as _calendar
from emporium.operators.rates import sales_revenue_base as _revenue_base
from emporium.plans import approximate, bus, dashboard, insights, loading, modeling, planning, quality, questions, recommending, trusted
from emporium.operators import cleaning
from emporium.session import warehouse_dir
from emporium.sources.raw import RetailTables

Job = Callable[[SparkSession, str], DataFrame]


def _job(analysis: Callable[[RetailTables], DataFrame]) -> Job:
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return analysis(RetailTables.from_folder(spark, folder))

    run.__name__ = analysis.__name__
    run.__qualname__ = analysis.__name__
    run.__doc__ = analysis.__doc__
    return run


def _tables(spark: SparkSession, folder: str) -> RetailTables:
    return RetailTables.from_folder(spark, folder)


# Business questions
gender_share = _job(questions.gender_share)
customers_by_country = _job(questions.customers_by_country)
units_by_age_band_product = _job(questions.units_by_age_band_product)
units_by_subcategory = _job(questions.units_by_subcategory)
top_products_by_revenue = _job(questions.top_products_by_revenue)
units_by_brand = _job(questions.units_by_brand)
sales_by_store_country = _job(questions.sales_by_store_country)
sales_by_year = _job(questions.sales_by_year)
sales_by_currency = _job(questions.sales_by_currency)
sales_by_product = _job(questions.sales_by_product)


def ask_business_question(spark: SparkSession, folder: str,
                          question: str = "Which countries have the highest sales by stores?") -> DataFrame:
    """Answer one of the ten business questions by its wording or name."""
    return questions.ask(_tables(spark, folder), question)


# Dashboard datasets
gender_distribution = _job(dashboard.gender_distribution)
age_distribution = _job(dashboard.age_distribution)
customer_purchase_metrics = _job(dashboard.customer_purchase_metrics)
aov_histogram = _job(dashboard.aov_histogram)
frequency_histogram = _job(dashboard.frequency_histogram)
preferred_products = _job(dashboard.preferred_products)
customer_segments = _job(dashboard.customer_segments)
customer_segments_positional = _job(dashboard.customer_segments_positional)
revenue_trend = _job(dashboard.revenue_trend)
product_revenue = _job(dashboard.product_revenue)
store_country_revenue = _job(dashboard.store_country_revenue)
currency_revenue = _job(dashboard.currency_revenue)
product_popularity = _job(dashboard.product_popularity)
product_margins = _job(dashboard.product_margins)
brand_margin_stack = _job(dashboard.brand_margin_stack)
category_units = _job(dashboard.category_units)
store_cohort_performance = _job(dashboard.store_cohort_performance)
geo_revenue = _job(dashboard.geo_revenue)


def refresh_dashboard(spark: SparkSession, folder: str, database: str = "dashboard") -> DataFrame:
    """Write all dashboard datasets as tables, replacing the previous run's rows."""
    return dashboard.refresh_dashboard(spark, _tables(spark, folder), database)


# Money insights
integrated_sales = _job(insights.integrated_sales)
convert_currency = _job(insights.convert_currency)
exchange_rate_impact = _job(insights.exchange_rate_impact)
seasonal_trends = _job(insights.seasonal_trends)
store_performance = _job(insights.store_performance)
monetary_aov = _job(insights.monetary_aov)
product_profit = _job(insights.product_profit)
store_country_monthly_sales = _job(insights.store_country_monthly_sales)
top_products_by_store_country = _job(insights.top_products_by_store_country)
customers_by_country_gender_band = _job(insights.customers_by_country_gender_band)

# Approximate summaries
approx_customers_by_store_country = _job(approximate.approx_customers_by_store_country)
approx_distinct_orders_by_year = _job(approximate.approx_distinct_orders_by_year)
approx_aov_percentiles = _job(approximate.approx_aov_percentiles)
approx_top_products_by_units = _job(approximate.approx_top_products_by_units)

# Marketing, stock and dashboard tools
customer_lifetime_value = _job(planning.customer_lifetime_value)
products_bought_together = _job(planning.products_bought_together)
sales_cube = _job(planning.sales_cube)
store_product_demand = _job(planning.store_product_demand)
expansion_regions = _job(planning.expansion_regions)
follow_up_purchases = _job(planning.follow_up_purchases)

recommend_products = _job(recommending.recommend_products)

# Quality
unmatched_sales_keys = _job(quality.unmatched_sales_keys)
table_profile = _job(quality.table_profile)


# Cleaning
def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows from the raw order lines."""
    return cleaning.clean_sales(_tables(spark, folder).order_lines)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers from the raw shoppers, ages as of 2022-01-01."""
    return cleaning.clean_customers(_tables(spark, folder).shoppers)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed products, money read with its decimal point."""
    return cleaning.clean_products(_tables(spark, folder).goods)


def clean_products_point_stripped(spark: SparkSession, folder: str) -> DataFrame:
    """Typed products with the legacy loader's point-stripping money reading."""
    return cleaning.clean_products(_tables(spark, folder).goods, keep_point=False)


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stores from the raw shops."""
    return cleaning.clean_stores(_tables(spark, folder).shops)


def clean_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed exchange rates from the raw rate rows."""
    return cleaning.clean_rates(_tables(spark, folder).fx_rates)


# Exchange rates
def currency_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency: the sum and number of its rate rows."""
    return _rate_summary(_tables(spark, folder).fx_rates)


def sales_revenue_base(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with its currency's summed rate, rate-row count and revenue."""
    t = _tables(spark, folder)
    return _revenue_base(t.order_lines, t.fx_rates)


def daily_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily rates per currency."""
    return _calendar(_tables(spark, folder).fx_rates)


# Loading
def load_retail_warehouse(spark: SparkSession, folder: str, database: str = "retail",
                          mode: str = "append") -> DataFrame:
    """Clean and add to the five warehouse tables; returns each table's row count."""
    return loading.load_retail_warehouse(spark, _tables(spark, folder), database, mode)


def replace_retail_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw tables and replace the five warehouse tables; returns each table's row count."""
    return load_retail_warehouse(spark, folder, mode="overwrite")


def warehouse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed warehouse, fill the dashboard and answer all ten business questions from its tables."""
    return loading.warehouse_reports(spark, _tables(spark, folder))


def trusted_sales(spark: SparkSession, folder: str, database: str = "trusted") -> DataFrame:
    """Write the order lines once each to a table of sound ones and one of faulty ones; returns both."""
    return trusted.load_trusted_sales(spark, _tables(spark, folder), database)


assign_surrogate_ids = _job(loading.assign_surrogate_ids)


def resume_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resumable landing-file load of the order lines into a typed sales table."""
    t = _tables(spark, folder)
    name = loading.landing_table_name(spark, folder)
    return loading.resume_sales_load(
        spark, t.order_lines, warehouse_dir(spark, name, "table"), warehouse_dir(spark, name, "progress")
    )


def run_sql_over_warehouse(spark: SparkSession, folder: str, sql: str = loading.STORE_COUNTRY_SALES_SQL) -> DataFrame:
    """Run SQL over the cleaned tables registered as views."""
    return loading.run_sql(spark, _tables(spark, folder), sql)


def consolidate_bus_files(spark: SparkSession, folder: str, table: str = "bus") -> DataFrame:
    """Append accepted bus files to ``table`` by header name; returns the records appended."""
    lines = _tables(spark, folder).bus_lines
    headers = bus.kept_headers(lines)
    bus.append_bus_files(spark, lines, table, headers)
    return bus.consolidate_bus_files(lines, [f.name for f in spark.table(table).schema.fields], headers)


def load_bus_folder(spark: SparkSession, folder: str, table: str = "bus_timetable") -> DataFrame:
    """Append the bus timetable CSV files in ``folder`` to ``table``; returns the refused files."""
    return bus.load_bus_folder(spark, folder, table)


# Segments and forecasts
customer_segment_clusters = _job(modeling.customer_segment_clusters)
sales_forecast = _job(modeling.sales_forecast)
product_demand_forecast = _job(modeling.product_demand_forecast)
delivery_lead_times = _job(insights.delivery_lead_times)
landing_lateness = _job(quality.landing_lateness)
repeat_purchase_rate = _job(insights.repeat_purchase_rate)
store_revenue_per_sqm_trend = _job(insights.store_revenue_per_sqm_trend)
