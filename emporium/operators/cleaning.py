"""Cleaning of the five raw retail tables into typed warehouse rows.

Each cleaner is one projection over its raw table, so Spark fuses it into the
scan: no shuffle, and only the referenced columns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.bands import location_of
from emporium.functions.dates import age_at, parse_date
from emporium.functions.money import MONEY_TYPE, parse_money

# Reference date for customer ages unless the caller gives another.
DEFAULT_AS_OF = dt.date(2022, 1, 1)

SALES_COLUMNS = [
    "order_number", "line_item", "order_date", "delivery_date", "customer_key",
    "store_key", "product_key", "quantity", "currency_code", "order_year",
]


def clean_sales(order_lines: DataFrame, keep_file_name: bool = False) -> DataFrame:
    """Typed sales rows: both dates parsed, currency text kept, order year added.

    Every raw row is kept, repeated rows included. Unreadable dates become
    null; a missing delivery date stays null rather than being filled.
    """
    order_date = parse_date("order_date")
    cols = [
        F.col("order_number"),
        F.col("line_item"),
        order_date.alias("order_date"),
        parse_date("delivery_date").alias("delivery_date"),
        F.col("customer_key"),
        F.col("store_key"),
        F.col("product_key"),
        F.col("quantity"),
        F.col("currency_code"),
        F.year(order_date).alias("order_year"),
    ]
    if keep_file_name:
        cols.append(F.col("file_name"))
    return order_lines.select(*cols)


def clean_customers(shoppers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Typed customers: birthday parsed, state and zip codes dropped, age and location added."""
    birthday = parse_date("birthday")
    return shoppers.select(
        "customer_key", "gender", "name", "city", "state", "country", "continent",
        birthday.alias("birthday"),
        age_at(birthday, as_of).alias("age"),
        location_of("city", "state", "country").alias("location"),
    )


def clean_products(goods: DataFrame, keep_point: bool = True) -> DataFrame:
    """Typed products: unit cost and price money text read as ``decimal(10,2)``.

    ``keep_point=False`` reproduces the legacy loader, which also stripped
    the decimal point (``$1,200.00`` became 120000).
    """
    return goods.select(
        "product_key", "product_name", "brand", "color",
        parse_money("unit_cost_usd", keep_point).alias("unit_cost_usd"),
        parse_money("unit_price_usd", keep_point).alias("unit_price_usd"),
        "subcategory_key", "subcategory", "category_key", "category",
    )


def clean_stores(shops: DataFrame) -> DataFrame:
    """Typed stores: a missing selling area becomes 0, open date parsed, open year added."""
    open_date = parse_date("open_date")
    return shops.select(
        "store_key", "country", "state",
        F.coalesce(F.col("square_meters"), F.lit(0.0)).try_cast(MONEY_TYPE).alias("square_metres"),
        open_date.alias("open_date"),
        F.year(open_date).alias("open_year"),
    )


def clean_rates(fx_rates: DataFrame) -> DataFrame:
    """Typed rates: date parsed, ``currency`` renamed to ``currency_code``; repeats kept."""
    return fx_rates.select(
        parse_date("rate_date").alias("rate_date"),
        F.col("currency").alias("currency_code"),
        F.col("exchange"),
    )


def product_prices(goods: DataFrame) -> DataFrame:
    """Narrow product table for money analyses: key, unit price and unit cost."""
    return goods.select(
        "product_key",
        parse_money("unit_price_usd").alias("price"),
        parse_money("unit_cost_usd").alias("cost"),
    )
