"""Analyses in real money: US-dollar revenue and profit from unit prices and costs.

The business reports value sales with summed exchange rates; these
use the product's unit price and cost instead, and convert to the order's own
currency at the rate in force on the order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.dates import parse_date
from emporium.functions.measures import ratio
from emporium.functions.money import parse_money
from emporium.operators.cleaning import DEFAULT_AS_OF
from emporium.operators.joins import broadcast_if_small
from emporium.operators.ranking import top_k_per_group
from emporium.operators.rates import RATE_SUMMARY_MAX_ROWS, first_rates, with_rate_as_of
from emporium.plans.common import (
    customer_attributes,
    known,
    sales_lines,
    with_customers,
    with_prices,
    with_products,
    with_stores,
)
from emporium.sources.raw import RetailTables

USD = "decimal(20,2)"


def _revenue_usd() -> F.Column:
    return (F.col("quantity") * F.col("price")).cast(USD)


def _sum0(c: F.Column | str, kind: str = "double") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(kind)


def integrated_sales(t: RetailTables) -> DataFrame:
    """One wide row per order line with customer, product and store attributes.

    Adds ``revenue_usd = quantity x unit price`` and
    ``profit_usd = quantity x (price - cost)``. Every line is kept; an unknown
    customer, product or store leaves its columns null.
    """
    lines = sales_lines(
        t, "order_number", "line_item", "order_date", "order_year", "customer_key",
        "product_key", "store_key", "quantity", "currency_code",
    )
    customers = t.shoppers.select("customer_key", F.col("country").alias("customer_country"))
    lines = lines.join(broadcast_if_small(customers), "customer_key", "left")
    products = t.goods.select(
        "product_key", "product_name", "brand", "category",
        parse_money("unit_price_usd").alias("price"), parse_money("unit_cost_usd").alias("cost"),
    )
    lines = lines.join(broadcast_if_small(products), "product_key", "left")
    stores = t.shops.select("store_key", F.col("country").alias("store_country"))
    lines = lines.join(broadcast_if_small(stores), "store_key", "left")
    return lines.select(
        "order_number", "line_item", "order_date", "order_year", "customer_key", "customer_country",
        "product_key", "product_name", "brand", "category", "store_key", "store_country",
        "quantity", "currency_code",
        _revenue_usd().alias("revenue_usd"),
        (F.col("quantity") * (F.col("price") - F.col("cost"))).cast(USD).alias("profit_usd"),
    )


def _converted_lines(t: RetailTables) -> DataFrame:
    lines = sales_lines(t, "order_number", "line_item", "order_date", "order_year", "currency_code",
                        "product_key", "quantity")
    lines = with_prices(lines, t).withColumn("revenue_usd", _revenue_usd())
    lines = with_rate_as_of(lines, t.fx_rates)
    return lines.withColumn("revenue_local", F.col("revenue_usd").cast("double") * F.col("rate"))


def convert_currency(t: RetailTables) -> DataFrame:
    """Each line's US-dollar revenue in the order's own currency, at the rate in force on the order date.

    The rate is the one of the latest rate day on or before the order date
    (rates are local units per US dollar). Every line is kept; no rate, no
    price or no date leaves the converted value null.
    """
    return _converted_lines(t).select(
        "order_number", "line_item", "order_date", "currency_code", "revenue_usd", "rate", "revenue_local"
    )


def exchange_rate_impact(t: RetailTables) -> DataFrame:
    """Per currency and order year: local revenue at dated rates against the currency's first rate."""
    # US-dollar revenue is summed by the date's text first, so rates are looked up per day, not per line.
    lines = with_prices(t.order_lines.select("currency_code", "order_date", "product_key", "quantity"), t)
    days = lines.groupBy("currency_code", "order_date").agg(F.sum(_revenue_usd()).alias("revenue_usd"))
    order_date = parse_date("order_date")
    days = with_rate_as_of(days.withColumns({"order_date": order_date, "order_year": F.year(order_date)}), t.fx_rates)
    # A known local revenue implies a readable order date: the rate lookup needs one.
    days = days.withColumn("revenue_local", F.col("revenue_usd").cast("double") * F.col("rate")).where("revenue_local is not null")
    first = broadcast_if_small(first_rates(t.fx_rates), RATE_SUMMARY_MAX_ROWS, within=t.fx_rates)
    out = days.join(first, "currency_code", "left").groupBy("currency_code", "order_year").agg(
        F.sum("revenue_local").alias("revenue_local"),
        F.sum(F.col("revenue_usd").cast("double") * F.col("first_rate")).alias("revenue_at_first_rate"),
    )
    return out.withColumn("impact", F.col("revenue_local") - F.col("revenue_at_first_rate")).orderBy(
        "currency_code", "order_year"
    )


def seasonal_trends(t: RetailTables) -> DataFrame:
    """Units and US-dollar revenue per year and month, with the month's share of its year."""
    lines = with_prices(sales_lines(t, "order_year", "order_month", "product_key", "quantity"), t)
    monthly = lines.groupBy("order_year", "order_month").agg(
        _sum0("quantity", "long").alias("units"),
        _sum0(_revenue_usd()).alias("revenue_usd"),
        known("order_year"),
    ).where("_known > 0").drop("_known")
    # One row per month: the window over a year holds at most twelve rows.
    year_total = F.sum("revenue_usd").over(Window.partitionBy("order_year"))
    return monthly.withColumn(
        "share_of_year", F.when(year_total != 0, F.col("revenue_usd") * 100.0 / year_total)
    ).orderBy("order_year", "order_month")


def store_performance(t: RetailTables) -> DataFrame:
    """Per store: orders, units, US-dollar revenue, and revenue per square metre.

    Lines are aggregated per store before the store table is joined, so the
    join sees one row per store.
    """
    lines = with_prices(t.order_lines.select("store_key", "order_number", "product_key", "quantity"), t)
    per_store = lines.groupBy("store_key").agg(
        F.count_distinct("order_number").alias("orders"),
        _sum0("quantity", "long").alias("units"),
        _sum0(_revenue_usd()).alias("revenue_usd"),
    )
    stores = t.shops.select(
        "store_key", "country", F.coalesce(F.col("square_meters"), F.lit(0.0)).alias("square_metres")
    )
    return (
        per_store.join(broadcast_if_small(stores), "store_key", "inner")
        .select(
            "store_key", "country", "orders", "units", "revenue_usd", "square_metres",
            ratio("revenue_usd", "square_metres").alias("revenue_per_sqm"),
        )
        .orderBy("store_key")
    )


def monetary_aov(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Average US-dollar order value per customer age band and gender.

    Lines are first valued and summed per (customer, order); the customer
    attributes are then joined to one row per order, so even the largest
    customer's rows are spread by order before any join on the customer key.
    """
    lines = with_prices(t.order_lines.select("customer_key", "order_number", "product_key", "quantity"), t)
    orders = lines.groupBy("customer_key", "order_number").agg(F.sum(_revenue_usd()).alias("_revenue"))
    orders = with_customers(orders, t, ["age_band", "gender"], as_of=as_of)
    out = orders.groupBy(F.col("age_band").alias("age_group"), "gender").agg(
        F.count_distinct("order_number").alias("orders"),
        _sum0("_revenue").alias("revenue_usd"),
    )
    return out.withColumn("aov_usd", ratio("revenue_usd", "orders")).orderBy("age_group", "gender")


def product_profit(t: RetailTables) -> DataFrame:
    """Realised US-dollar revenue, profit and sales-weighted margin per product."""
    lines = with_prices(t.order_lines.select("product_key", "quantity"), t, how="inner")
    both_known = F.col("price").isNotNull() & F.col("cost").isNotNull()
    per_product = lines.groupBy("product_key").agg(
        _sum0("quantity", "long").alias("units"),
        _sum0(_revenue_usd()).alias("revenue_usd"),
        _sum0(F.col("quantity") * (F.col("price") - F.col("cost"))).alias("profit_usd"),
        F.sum(F.when(both_known, F.col("quantity") * F.col("price"))).cast("double").alias("_priced"),
    )
    names = t.goods.select("product_key", "product_name")
    return (
        per_product.join(broadcast_if_small(names), "product_key", "inner")
        .select(
            "product_key", "product_name", "units", "revenue_usd", "profit_usd",
            F.when(F.col("_priced") != 0, F.col("profit_usd") * 100.0 / F.col("_priced")).alias("margin_pct"),
        )
        .orderBy("product_key")
    )


def store_country_monthly_sales(t: RetailTables) -> DataFrame:
    """Orders, units and US-dollar revenue per store country and calendar month."""
    lines = sales_lines(t, "order_year", "order_month", "store_key", "order_number", "product_key", "quantity")
    lines = with_prices(with_stores(lines, t, ["country"]), t)
    return lines.groupBy("country", "order_year", "order_month").agg(
        F.count_distinct("order_number").alias("orders"),
        _sum0("quantity", "long").alias("units"),
        _sum0(_revenue_usd()).alias("revenue_usd"),
        known("order_year"),
    ).where("_known > 0").drop("_known").orderBy("country", "order_year", "order_month")


def top_products_by_store_country(t: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names by units within each store country.

    Units are aggregated per (country, name) first, so the ranking window only
    sees one row per country and product.
    """
    lines = with_stores(t.order_lines.select("store_key", "product_key", "quantity"), t, ["country"])
    lines = with_products(lines, t, ["product_name"])
    units = lines.groupBy("country", "product_name").agg(_sum0("quantity", "long").alias("units"))
    ranked = top_k_per_group(units, "country", k, F.col("units").desc(), F.col("product_name").asc_nulls_last())
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "product_name", "units").orderBy(
        "country", "rank"
    )


def customers_by_country_gender_band(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customer counts per country, gender and age band, for targeted marketing."""
    return (
        customer_attributes(t, as_of)
        .groupBy("country", "gender", F.col("age_band").alias("age_group"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("country", "gender", "age_group")
    )


def delivery_lead_times(t: RetailTables) -> DataFrame:
    """Days from order to delivery per customer country and order year.

    Only lines with both dates readable count (in-store orders have no
    delivery date). ``median_days`` is exact: Spark's percentile keeps a count
    per distinct value, and lead times take few distinct values.
    """
    lines = sales_lines(t, "customer_key", "order_date", "order_year", "delivery_date")
    days = F.datediff(parse_date("delivery_date"), F.col("order_date"))
    lines = lines.select("customer_key", "order_year", days.alias("days"))
    customers = t.shoppers.select("customer_key", "country")
    lines = lines.join(broadcast_if_small(customers), "customer_key", "inner")
    # Days are null unless both dates are readable; empty groups are dropped
    # after aggregating, so no date is parsed twice.
    return lines.groupBy("country", "order_year").agg(
        F.count("days").alias("deliveries"),
        F.avg("days").alias("mean_days"),
        F.percentile("days", 0.5).alias("median_days"),
        F.max("days").alias("max_days"),
    ).where(F.col("deliveries") > 0).orderBy("country", "order_year")


def repeat_purchase_rate(t: RetailTables) -> DataFrame:
    """Share of buying customers who ordered in more than one calendar month.

    Per customer country and the year of the customer's first readable order:
    ``buyers``, ``repeat_buyers`` (orders in two or more distinct months) and
    ``repeat_rate`` in percent. Lines are first reduced to one row per
    customer and month, then to one row per customer, so no step holds more
    than a customer's months.
    """
    lines = sales_lines(t, "customer_key", "order_year", "order_month")
    months = lines.where(F.col("order_year").isNotNull()).select(
        "customer_key", (F.col("order_year") * 12 + F.col("order_month") - 1).alias("_month")
    ).distinct()
    per_customer = months.groupBy("customer_key").agg(
        F.min("_month").alias("_first"), F.count(F.lit(1)).alias("_months")
    )
    per_customer = with_customers(per_customer, t, ["country"])
    cohorts = per_customer.groupBy("country", F.floor(F.col("_first") / 12).cast("int").alias("first_order_year")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_months") > 1, True)).alias("repeat_buyers"),
    )
    return cohorts.withColumn("repeat_rate", F.col("repeat_buyers") * 100.0 / F.col("buyers")).orderBy(
        "country", "first_order_year"
    )


def store_revenue_per_sqm_trend(t: RetailTables) -> DataFrame:
    """Yearly US-dollar revenue per square metre of selling area, per store.

    Lines are summed per (store, order year) before the store table is
    joined; unknown stores and unreadable dates are left out. The area is
    the store's square_meters with null as 0, and ``revenue_per_sqm`` is null
    for a zero area (the online store).
    """
    lines = with_prices(sales_lines(t, "store_key", "order_year", "product_key", "quantity"), t)
    yearly = lines.groupBy("store_key", "order_year").agg(
        _sum0(_revenue_usd()).alias("revenue_usd"), known("order_year")
    ).where("_known > 0").drop("_known")
    stores = t.shops.select(
        "store_key", "country", F.coalesce(F.col("square_meters"), F.lit(0.0)).alias("square_metres")
    )
    return (
        yearly.join(broadcast_if_small(stores), "store_key", "inner")
        .select(
            "store_key", "country", "order_year", "revenue_usd", "square_metres",
            ratio("revenue_usd", "square_metres").alias("revenue_per_sqm"),
        )
        .orderBy("store_key", "order_year")
    )
