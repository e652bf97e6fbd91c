"""The ten business questions of the sales-insights page.

They follow SQL rules: inner joins, a null group key forms its own group, and
a sum over only nulls is null. "Revenue" is the reports' own measure, units
times the summed exchange rates of the sale's currency (no price involved);
see :mod:`emporium.operators.rates`. Ties are broken by the group key so the
order is repeatable.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.cleaning import DEFAULT_AS_OF
from emporium.operators.shares import with_share
from emporium.plans.common import customer_attributes, revenue_by_day, revenue_lines, with_products, with_stores
from emporium.sources.raw import RetailTables


def gender_share(t: RetailTables) -> DataFrame:
    """Share of customers per gender, 0-100, unrounded; null gender is its own group."""
    counts = t.shoppers.groupBy("gender").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, "n").select("gender", "percentage")


def customers_by_country(t: RetailTables) -> DataFrame:
    """Customers per customer country, most first."""
    return (
        t.shoppers.groupBy("country")
        .agg(F.count(F.lit(1)).alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), F.col("country").asc_nulls_last())
    )


def units_by_age_band_product(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Units per customer age band and product name (names shared by keys merge)."""
    lines = t.order_lines.select("customer_key", "product_key", "quantity")
    lines = lines.join(customer_attributes(t, as_of).select("customer_key", "age_band"), "customer_key")
    lines = with_products(lines, t, ["product_name"])
    return (
        lines.groupBy(F.col("age_band").alias("age_group"), "product_name")
        .agg(F.sum("quantity").alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc_nulls_first(), "age_group", F.col("product_name").asc_nulls_last())
    )


def _units_by_product_column(t: RetailTables, col: str) -> DataFrame:
    lines = with_products(t.order_lines.select("product_key", "quantity"), t, [col])
    return (
        lines.groupBy(col)
        .agg(F.sum("quantity").alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc_nulls_first(), F.col(col).asc_nulls_last())
    )


def units_by_subcategory(t: RetailTables) -> DataFrame:
    """Units sold per product subcategory, most first."""
    return _units_by_product_column(t, "subcategory")


def units_by_brand(t: RetailTables) -> DataFrame:
    """Units sold per brand, most first."""
    return _units_by_product_column(t, "brand")


def _revenue_by_product_name(t: RetailTables, out: str) -> DataFrame:
    lines = with_products(revenue_lines(t, "product_key"), t, ["product_name"])
    return lines.groupBy("product_name").agg(F.sum("revenue").alias(out))


def top_products_by_revenue(t: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most revenue (a null total ranks first)."""
    return (
        _revenue_by_product_name(t, "total_revenue")
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_name").asc_nulls_last())
        .limit(k)
    )


def sales_by_product(t: RetailTables) -> DataFrame:
    """Revenue per product name for every product sold, most first."""
    return _revenue_by_product_name(t, "total_sales").orderBy(
        F.col("total_sales").desc_nulls_first(), F.col("product_name").asc_nulls_last()
    )


def sales_by_store_country(t: RetailTables) -> DataFrame:
    """Revenue per store country ('Online' is one country), most first."""
    lines = with_stores(revenue_lines(t, "store_key"), t, ["country"])
    return (
        lines.groupBy("country")
        .agg(F.sum("revenue").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("country").asc_nulls_last())
    )


def sales_by_year(t: RetailTables) -> DataFrame:
    """Revenue per order year, oldest first; unreadable dates form a null year, last."""
    return (
        revenue_by_day(t)
        .groupBy("order_year")
        .agg(F.sum("revenue").alias("total_sales"))
        .orderBy(F.col("order_year").asc_nulls_last())
    )


def sales_by_currency(t: RetailTables) -> DataFrame:
    """Revenue per currency code, most first."""
    return (
        revenue_lines(t)
        .groupBy("currency_code")
        .agg(F.sum("revenue").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("currency_code").asc_nulls_last())
    )


# The ten questions, under the wording the sales-insights page shows them with.
QUESTIONS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "What percentage of customers are male and female?": gender_share,
    "Where are the customers located?": customers_by_country,
    "Which age group prefers products most and least?": units_by_age_band_product,
    "What products are preferred by customers based on subcategories?": units_by_subcategory,
    "What are the most profitable products?": top_products_by_revenue,
    "Which brands are preferred by customers?": units_by_brand,
    "Which countries have the highest sales by stores?": sales_by_store_country,
    "What is the overall sales over the years?": sales_by_year,
    "Which currency codes have the highest sales?": sales_by_currency,
    "What is the overall sales by products?": sales_by_product,
}


def all_answers(t: RetailTables) -> DataFrame:
    """The answers to all ten questions in one table.

    One row for each row of an answer: ``question`` (its function's name), the
    answer's group columns as text in ``group_1`` and ``group_2`` (null where it
    has only one), and its measure in ``value``.
    """
    answers = []
    for question in QUESTIONS.values():
        answer = question(t)
        first, *second, value = answer.columns
        answers.append(answer.select(
            F.lit(question.__name__).alias("question"), F.col(first).cast("string").alias("group_1"),
            (F.col(second[0]) if second else F.lit(None)).cast("string").alias("group_2"), F.col(value).cast("double").alias("value")))
    return functools.reduce(DataFrame.unionByName, answers)


def ask(t: RetailTables, question: str) -> DataFrame:
    """Answer one of the ten questions, by its wording or its function name."""
    if question in QUESTIONS:
        return QUESTIONS[question](t)
    by_name = {fn.__name__: fn for fn in QUESTIONS.values()}
    if question in by_name:
        return by_name[question](t)
    raise KeyError(f"unknown question {question!r}; known: {sorted(by_name)}")
