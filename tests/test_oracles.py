"""Each analysis against a plain DuckDB statement of what it returns.

Revenue statements sum the rates for each currency first, as the plans do;
the hand-worked results test that this equals joining every rate row.
"""

import os

import pytest

from emporium import jobs
from emporium.operators import cleaning_sql, rates_sql
from emporium.plans import dashboard_sql, insights_sql, loading_sql, planning_sql, quality_sql, questions_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "gender_share": (jobs.gender_share, questions_sql.GENDER_SHARE_SQL),
    "customers_by_country": (jobs.customers_by_country, questions_sql.CUSTOMERS_BY_COUNTRY_SQL),
    "units_by_age_band_product": (jobs.units_by_age_band_product, questions_sql.UNITS_BY_AGE_BAND_PRODUCT_SQL),
    "units_by_subcategory": (jobs.units_by_subcategory, questions_sql.UNITS_BY_SUBCATEGORY_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, questions_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    "units_by_brand": (jobs.units_by_brand, questions_sql.UNITS_BY_BRAND_SQL),
    "sales_by_store_country": (jobs.sales_by_store_country, questions_sql.SALES_BY_STORE_COUNTRY_SQL),
    "sales_by_year": (jobs.sales_by_year, questions_sql.SALES_BY_YEAR_SQL),
    "sales_by_currency": (jobs.sales_by_currency, questions_sql.SALES_BY_CURRENCY_SQL),
    "sales_by_product": (jobs.sales_by_product, questions_sql.SALES_BY_PRODUCT_SQL),
    "gender_distribution": (jobs.gender_distribution, dashboard_sql.GENDER_DISTRIBUTION_SQL),
    "age_distribution": (jobs.age_distribution, dashboard_sql.AGE_DISTRIBUTION_SQL),
    "customer_purchase_metrics": (jobs.customer_purchase_metrics, dashboard_sql.CUSTOMER_PURCHASE_METRICS_SQL),
    "aov_histogram": (jobs.aov_histogram, dashboard_sql.AOV_HISTOGRAM_SQL),
    "frequency_histogram": (jobs.frequency_histogram, dashboard_sql.FREQUENCY_HISTOGRAM_SQL),
    "preferred_products": (jobs.preferred_products, dashboard_sql.PREFERRED_PRODUCTS_SQL),
    "customer_segments": (jobs.customer_segments, dashboard_sql.CUSTOMER_SEGMENTS_SQL),
    "customer_segments_positional": (jobs.customer_segments_positional, dashboard_sql.CUSTOMER_SEGMENTS_POSITIONAL_SQL),
    "revenue_trend": (jobs.revenue_trend, dashboard_sql.REVENUE_TREND_SQL),
    "product_revenue": (jobs.product_revenue, dashboard_sql.PRODUCT_REVENUE_SQL),
    "store_country_revenue": (jobs.store_country_revenue, dashboard_sql.STORE_COUNTRY_REVENUE_SQL),
    "geo_revenue": (jobs.geo_revenue, dashboard_sql.GEO_REVENUE_SQL),
    "currency_revenue": (jobs.currency_revenue, dashboard_sql.CURRENCY_REVENUE_SQL),
    "product_popularity": (jobs.product_popularity, dashboard_sql.PRODUCT_POPULARITY_SQL),
    "product_margins": (jobs.product_margins, dashboard_sql.PRODUCT_MARGINS_SQL),
    "brand_margin_stack": (jobs.brand_margin_stack, dashboard_sql.BRAND_MARGIN_STACK_SQL),
    "category_units": (jobs.category_units, dashboard_sql.CATEGORY_UNITS_SQL),
    "store_cohort_performance": (jobs.store_cohort_performance, dashboard_sql.STORE_COHORT_PERFORMANCE_SQL),
    "integrated_sales": (jobs.integrated_sales, insights_sql.INTEGRATED_SALES_SQL),
    "convert_currency": (jobs.convert_currency, insights_sql.CONVERT_CURRENCY_SQL),
    "exchange_rate_impact": (jobs.exchange_rate_impact, insights_sql.EXCHANGE_RATE_IMPACT_SQL),
    "seasonal_trends": (jobs.seasonal_trends, insights_sql.SEASONAL_TRENDS_SQL),
    "store_performance": (jobs.store_performance, insights_sql.STORE_PERFORMANCE_SQL),
    "monetary_aov": (jobs.monetary_aov, insights_sql.MONETARY_AOV_SQL),
    "product_profit": (jobs.product_profit, insights_sql.PRODUCT_PROFIT_SQL),
    "store_country_monthly_sales": (jobs.store_country_monthly_sales, insights_sql.STORE_COUNTRY_MONTHLY_SALES_SQL),
    "top_products_by_store_country": (jobs.top_products_by_store_country, insights_sql.TOP_PRODUCTS_BY_STORE_COUNTRY_SQL),
    "customers_by_country_gender_band": (jobs.customers_by_country_gender_band, insights_sql.CUSTOMERS_BY_COUNTRY_GENDER_BAND_SQL),
    "unmatched_sales_keys": (jobs.unmatched_sales_keys, quality_sql.UNMATCHED_SALES_KEYS_SQL),
    "table_profile": (jobs.table_profile, quality_sql.TABLE_PROFILE_SQL),
    "clean_sales": (jobs.clean_sales, cleaning_sql.CLEAN_SALES_SQL),
    "clean_customers": (jobs.clean_customers, cleaning_sql.CLEAN_CUSTOMERS_SQL),
    "clean_products": (jobs.clean_products, cleaning_sql.CLEAN_PRODUCTS_SQL),
    "clean_products_point_stripped": (jobs.clean_products_point_stripped, cleaning_sql.CLEAN_PRODUCTS_POINT_STRIPPED_SQL),
    "clean_stores": (jobs.clean_stores, cleaning_sql.CLEAN_STORES_SQL),
    "clean_rates": (jobs.clean_rates, cleaning_sql.CLEAN_RATES_SQL),
    "currency_rate_summary": (jobs.currency_rate_summary, rates_sql.CURRENCY_RATE_SUMMARY_SQL),
    "sales_revenue_base": (jobs.sales_revenue_base, rates_sql.SALES_REVENUE_BASE_SQL),
    "daily_rate_calendar": (jobs.daily_rate_calendar, rates_sql.DAILY_RATE_CALENDAR_SQL),
    "assign_surrogate_ids": (jobs.assign_surrogate_ids, loading_sql.ASSIGN_SURROGATE_IDS_SQL),
    "load_retail_warehouse": (jobs.replace_retail_warehouse, loading_sql.LOAD_RETAIL_WAREHOUSE_SQL),
    "run_sql_over_warehouse": (jobs.run_sql_over_warehouse, questions_sql.SALES_BY_STORE_COUNTRY_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, planning_sql.CUSTOMER_LIFETIME_VALUE_SQL),
    "products_bought_together": (jobs.products_bought_together, planning_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "sales_cube": (jobs.sales_cube, planning_sql.SALES_CUBE_SQL),
    "store_product_demand": (jobs.store_product_demand, planning_sql.STORE_PRODUCT_DEMAND_SQL),
    "expansion_regions": (jobs.expansion_regions, planning_sql.EXPANSION_REGIONS_SQL),
    "follow_up_purchases": (jobs.follow_up_purchases, planning_sql.FOLLOW_UP_PURCHASES_SQL),
    "trusted_sales": (jobs.trusted_sales, quality_sql.TRUSTED_SALES_SQL),
    "warehouse_reports": (jobs.warehouse_reports, questions_sql.ALL_ANSWERS_SQL),
    "delivery_lead_times": (jobs.delivery_lead_times, insights_sql.DELIVERY_LEAD_TIMES_SQL),
    "landing_lateness": (jobs.landing_lateness, quality_sql.LANDING_LATENESS_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, insights_sql.REPEAT_PURCHASE_RATE_SQL),
    "store_revenue_per_sqm_trend": (jobs.store_revenue_per_sqm_trend, insights_sql.STORE_REVENUE_PER_SQM_TREND_SQL),
    "refresh_dashboard": (jobs.refresh_dashboard, dashboard_sql.REFRESH_DASHBOARD_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables next to TEST_DATA_DIR")
    job, sql = CASES[name]
    df = job(spark, path)
    want_cols, want_rows = duckdb_rows(path, sql)
    assert_same_rows(df.columns, df.collect(), want_cols, want_rows)
