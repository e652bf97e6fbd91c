"""The seventeen datasets behind the customer-analysis dashboard.

They follow the dashboard's data-frame rules rather than SQL's: a null group
key is left out, and a group whose values are all null sums to 0. Revenue is
the reports' own measure, units times the summed exchange rates of the sale's
currency (see :mod:`emporium.operators.rates`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.measures import margin_pct
from emporium.functions.dates import parse_date
from emporium.operators.cleaning import DEFAULT_AS_OF, clean_products
from emporium.operators.histogram import equal_width_histogram
from emporium.operators.joins import broadcast_if_small
from emporium.operators.ranking import bottom_k
from emporium.operators.row_ids import align_by_position
from emporium.operators.shares import with_share
from emporium.plans.common import customer_attributes, known, revenue_by_day, revenue_lines, with_products, with_stores
from emporium.session import shared_dir
from emporium.sources.raw import RetailTables
from emporium.sources.warehouse import append_or_create


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0))


def gender_distribution(t: RetailTables) -> DataFrame:
    """Customers and their share per gender; customers without a gender are left out."""
    known = t.shoppers.where(F.col("gender").isNotNull())
    return with_share(known.groupBy("gender").agg(F.count(F.lit(1)).alias("customers")), "customers")


def age_distribution(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers at each exact age, youngest first; unknown ages are left out."""
    ages = customer_attributes(t, as_of).groupBy("age").agg(F.count(F.lit(1)).alias("customers"), known("age"))
    return ages.where("_known > 0").drop("_known").orderBy("age")


def customer_purchase_metrics(t: RetailTables) -> DataFrame:
    """Per buying customer: distinct orders, units, and units per order (``aov``).

    ``aov`` counts units, not money, as the dashboard defines it. Spark plans
    the distinct count by shuffling on (customer, order), so one very large
    customer is spread over many tasks. Unknown customers are dropped with a
    semi join of the aggregated rows, one for each customer.
    """
    lines = t.order_lines.select("customer_key", "order_number", "quantity")
    metrics = lines.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("purchase_frequency"),
        _sum0("quantity").cast("long").alias("quantity"),
    )
    known = broadcast_if_small(t.shoppers.select("customer_key"))
    return metrics.join(known, "customer_key", "left_semi").withColumn(
        "aov", F.col("quantity") / F.col("purchase_frequency")
    )


def aov_histogram(t: RetailTables, bins: int = 20, metrics: DataFrame | None = None) -> DataFrame:
    """Customers over units per order, in equal-width bins.

    ``metrics`` reuses an already computed ``customer_purchase_metrics``.
    """
    metrics = customer_purchase_metrics(t) if metrics is None else metrics
    return equal_width_histogram(metrics, "aov", bins, "customers")


def frequency_histogram(t: RetailTables, bins: int = 20, metrics: DataFrame | None = None) -> DataFrame:
    """Customers over their number of distinct orders, in equal-width bins.

    ``metrics`` reuses an already computed ``customer_purchase_metrics``.
    """
    metrics = customer_purchase_metrics(t) if metrics is None else metrics
    return equal_width_histogram(metrics, "purchase_frequency", bins, "customers")


def preferred_products(t: RetailTables, k: int = 20) -> DataFrame:
    """The ``k`` product names on the most order lines."""
    lines = with_products(t.order_lines.select("product_key"), t, ["product_name"])
    return (
        lines.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.col("line_count").desc(), "product_name")
        .limit(k)
    )


def customer_segments(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF,
                      metrics: DataFrame | None = None) -> DataFrame:
    """Purchase metrics with each buyer's own age group and gender, joined on the key.

    ``metrics`` reuses an already computed ``customer_purchase_metrics``.
    """
    metrics = customer_purchase_metrics(t) if metrics is None else metrics
    attrs = customer_attributes(t, as_of).select("customer_key", "age_group", "gender")
    return metrics.join(broadcast_if_small(attrs), "customer_key", "left")


def customer_segments_positional(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Purchase metrics with age group and gender taken by row position.

    Reproduces the legacy dashboard, which paired the i-th buyer (in key
    order) with the i-th customer (in key order, buyers or not), so the
    attributes shift after every customer who bought nothing. Both sides get
    dense 1-based positions and are joined on them.
    """
    attrs = customer_attributes(t, as_of).select(
        F.col("customer_key").alias("_attr_key"), "age_group", "gender"
    )
    paired = align_by_position(customer_purchase_metrics(t), attrs, ["customer_key"], ["_attr_key"])
    return paired.select("customer_key", "purchase_frequency", "quantity", "aov", "age_group", "gender")


def revenue_trend(t: RetailTables) -> DataFrame:
    """Revenue per order year, oldest first; lines with unreadable dates are left out."""
    years = revenue_by_day(t).groupBy("order_year").agg(
        _sum0("revenue").alias("revenue"), known("order_year")
    )
    return years.where("_known > 0").drop("_known").orderBy("order_year")


def product_revenue(t: RetailTables) -> DataFrame:
    """Revenue per product name for every product sold, most first."""
    lines = with_products(revenue_lines(t, "product_key"), t, ["product_name"], how="left")
    return (
        lines.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(_sum0("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), "product_name")
    )


def store_country_revenue(t: RetailTables) -> DataFrame:
    """Revenue per store country, most first; lines of unknown stores are left out."""
    lines = with_stores(revenue_lines(t, "store_key"), t, ["country"], how="left")
    return (
        lines.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(_sum0("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), "country")
    )


def geo_revenue(t: RetailTables) -> DataFrame:
    """Revenue per store country for the map; the same rows as ``store_country_revenue``."""
    return store_country_revenue(t)


def currency_revenue(t: RetailTables) -> DataFrame:
    """Revenue per currency code, in code order."""
    return revenue_lines(t).groupBy("currency_code").agg(_sum0("revenue").alias("revenue")).orderBy("currency_code")


def product_popularity(t: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` most and ``k`` least sold product names by units, tagged.

    With fewer than ``2k`` names some appear under both tags; names never sold
    do not appear.
    """
    lines = with_products(t.order_lines.select("product_key", "quantity"), t, ["product_name"], how="left")
    units = (
        lines.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(_sum0("quantity").cast("long").alias("quantity"))
    )
    most = units.orderBy(F.col("quantity").desc(), "product_name").limit(k)
    least = bottom_k(units, k, "quantity", "product_name")
    return most.withColumn("popularity", F.lit("Most Popular")).unionByName(
        least.withColumn("popularity", F.lit("Least Popular"))
    )


def product_margins(t: RetailTables) -> DataFrame:
    """Profit margin of every catalogue product, highest first; sales play no part."""
    products = clean_products(t.goods)
    return products.select(
        "product_key", "product_name", "brand", "unit_cost_usd", "unit_price_usd",
        margin_pct("unit_price_usd", "unit_cost_usd").alias("profit_margin"),
    ).orderBy(F.col("profit_margin").desc_nulls_last(), "product_key")


def brand_margin_stack(t: RetailTables) -> DataFrame:
    """Sum (not average) of product margins per brand, as the stacked margin bar shows it."""
    margins = product_margins(t).where(F.col("brand").isNotNull())
    return margins.groupBy("brand").agg(
        F.coalesce(F.sum("profit_margin"), F.lit(0.0)).alias("total_margin")
    )


def category_units(t: RetailTables) -> DataFrame:
    """Units per category and subcategory, most first, without subtotals."""
    lines = with_products(t.order_lines.select("product_key", "quantity"), t, ["category", "subcategory"], how="left")
    return (
        lines.where(F.col("category").isNotNull() & F.col("subcategory").isNotNull())
        .groupBy("category", "subcategory")
        .agg(_sum0("quantity").cast("long").alias("quantity"))
        .orderBy(F.col("quantity").desc(), "category", "subcategory")
    )


def store_cohort_performance(t: RetailTables) -> DataFrame:
    """Revenue, units and selling area per store opening year, inflated per rate row.

    The legacy dashboard summed units and store area over the sale-by-rate
    join, so each is multiplied by the number of rate rows of the sale's
    currency (``rate_rows``); that inflation is kept on purpose.
    """
    stores = t.shops.select(
        "store_key",
        F.year(parse_date("open_date")).alias("open_year"),
        F.coalesce(F.col("square_meters"), F.lit(0.0)).alias("area"),
    )
    lines = revenue_lines(t, "store_key").join(broadcast_if_small(stores), "store_key", "left")
    return (
        lines.where(F.col("open_year").isNotNull())
        .groupBy("open_year")
        .agg(
            _sum0("revenue").alias("revenue"),
            F.coalesce(F.sum(F.col("quantity").cast("long") * F.col("rate_rows")), F.lit(0)).cast("long").alias("quantity"),
            F.coalesce(F.sum(F.col("area") * F.col("rate_rows")), F.lit(0.0)).alias("square_metres"),
        )
        .orderBy("open_year")
    )


def units_by_product_store_currency(order_lines: DataFrame) -> DataFrame:
    """Units per product, store and currency, in the shape of order lines.

    Whatever only sums units gives the same result on these rows, whose number
    is bounded by the catalogue, the stores and the currencies.
    """
    return order_lines.groupBy("product_key", "store_key", "currency_code").agg(F.sum("quantity").alias("quantity"))


# Every dashboard dataset, by name.
DATASETS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "gender_distribution": gender_distribution,
    "age_distribution": age_distribution,
    "customer_purchase_metrics": customer_purchase_metrics,
    "aov_histogram": aov_histogram,
    "frequency_histogram": frequency_histogram,
    "preferred_products": preferred_products,
    "customer_segments": customer_segments,
    "revenue_trend": revenue_trend,
    "product_revenue": product_revenue,
    "store_country_revenue": store_country_revenue,
    "currency_revenue": currency_revenue,
    "product_popularity": product_popularity,
    "product_margins": product_margins,
    "brand_margin_stack": brand_margin_stack,
    "category_units": category_units,
    "store_cohort_performance": store_cohort_performance,
    "geo_revenue": geo_revenue,
}


# Datasets that only sum units, or revenue made of them.
UNIT_SUMS = {"product_revenue", "store_country_revenue", "currency_revenue", "product_popularity", "category_units", "store_cohort_performance"}


def refresh_dashboard(spark: SparkSession, t: RetailTables, database: str = "dashboard",
                      parallel_jobs: int = 4) -> DataFrame:
    """Compute every dashboard dataset and write each to its own table in ``database``.

    Each table is replaced on every run. The base datasets are computed from
    the given tables first, those that only sum units from one shared summary
    of the order lines; the histograms and segments are then derived from
    the written purchase metrics, and the map data from the written
    store-country revenue, so shared work is done once and the datasets agree
    with each other. Within each phase up to ``parallel_jobs`` independent
    writes share the cluster. Returns ``dataset`` and ``rows_written``, each
    table's row count after the write.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    shared_dir(spark)  # makes sure a checkpoint folder is set
    units = units_by_product_store_currency(t.order_lines).checkpoint()
    summed = RetailTables({"order_lines": units}, t.table)

    def table(name: str) -> str:
        return f"{database}.{name}"

    def derived() -> dict[str, Callable[[], DataFrame]]:
        metrics = spark.table(table("customer_purchase_metrics"))
        return {
            "aov_histogram": lambda: aov_histogram(t, metrics=metrics),
            "frequency_histogram": lambda: frequency_histogram(t, metrics=metrics),
            "customer_segments": lambda: customer_segments(t, metrics=metrics),
            "geo_revenue": lambda: spark.table(table("store_country_revenue")),
        }

    later = {"aov_histogram", "frequency_histogram", "customer_segments", "geo_revenue"}
    first = {name: (lambda build=build, of=summed if name in UNIT_SUMS else t: build(of)) for name, build in DATASETS.items() if name not in later}

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = item
        append_or_create(build(), table(name), mode="overwrite")
        return name, spark.table(table(name)).count()

    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts.update(pool.map(write, first.items()))
        counts.update(pool.map(write, derived().items()))
    return spark.createDataFrame([(name, counts[name]) for name in DATASETS], "dataset string, rows_written bigint")
