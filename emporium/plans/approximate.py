"""Approximate summaries, cheap enough to refresh often over all the data.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
each task builds a compact sketch per group and only the sketches are
shuffled and merged. The sketches are mergeable, so per-day sketches could be
stored and combined later without rereading the lines. Percentiles use
Spark's Greenwald-Khanna summaries. Neither sorts nor collects values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans.common import known, sales_lines, with_products, with_stores
from emporium.plans.dashboard import customer_purchase_metrics
from emporium.sources.raw import RetailTables

AOV_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def distinct_estimate(c: str, lg_k: int) -> F.Column:
    """HLL estimate of distinct non-null ``c`` values; relative error about 1.04 / 2^(lg_k / 2)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_customers_by_store_country(t: RetailTables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per store country (about 0.8% error at lg_k 14)."""
    lines = with_stores(t.order_lines.select("store_key", "customer_key"), t, ["country"])
    return lines.groupBy("country").agg(distinct_estimate("customer_key", lg_k).alias("customers")).orderBy("country")


def approx_distinct_orders_by_year(t: RetailTables, lg_k: int = 16) -> DataFrame:
    """Estimated distinct orders per order year (about 0.4% error at lg_k 16); unreadable dates left out."""
    years = sales_lines(t, "order_year", "order_number").groupBy("order_year").agg(
        distinct_estimate("order_number", lg_k).alias("orders"), known("order_year")
    )
    return years.where("_known > 0").drop("_known").orderBy("order_year")


def approx_aov_percentiles(t: RetailTables, percentiles: list[float] = AOV_PERCENTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of customers' units per order (rank error about 1/``accuracy``)."""
    values = customer_purchase_metrics(t).select("aov")
    est = values.select(F.percentile_approx("aov", percentiles, accuracy).alias("_v"))
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return est.select(F.posexplode("_v").alias("_i", "aov")).select(
        F.element_at(ps, F.col("_i") + 1).alias("p"), F.col("aov").cast("double").alias("aov")
    )


def approx_top_products_by_units(t: RetailTables, k: int = 20) -> DataFrame:
    """Leaderboard of the ``k`` best-selling product names by units.

    The product catalogue is small, so exact per-name totals come from one
    partially aggregated pass and a distributed take-ordered; the estimate is
    exact, well inside any error budget, at the cost of an approximate one.
    """
    lines = with_products(t.order_lines.select("product_key", "quantity"), t, ["product_name"])
    return (
        lines.groupBy("product_name")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
        .orderBy(F.col("units").desc(), F.col("product_name").asc_nulls_last())
        .limit(k)
    )
