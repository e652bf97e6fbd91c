"""Data-quality reports on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.dates import parse_date
from emporium.operators.joins import broadcast_if_small
from emporium.operators.profile import profile_tables
from emporium.operators.rates import RATE_SUMMARY_MAX_ROWS
from emporium.sources.raw import RAW_SCHEMAS, RetailTables


def _key_flags(keys: DataFrame, key: str, flag: str, max_rows: int | None = None) -> DataFrame:
    marked = keys.select(key).withColumn(flag, F.lit(True))
    return broadcast_if_small(marked, max_rows)


def unmatched_sales_keys(t: RetailTables) -> DataFrame:
    """Order lines that the joined reports silently drop, one row per line and problem.

    Problems: ``unknown_customer``, ``unknown_product``, ``unknown_store``,
    ``unknown_currency`` (null, or no exact match among the rate currencies)
    and ``bad_order_date`` (not a valid month/day/year date). ``value`` is the
    offending raw value as text. The keys of each dimension are unique and
    left-joined once; a line's problems are then exploded from an
    array, so every line is read once.
    """
    lines = t.order_lines.select(
        "order_number", "line_item", "file_name", "customer_key", "product_key",
        "store_key", "currency_code", "order_date",
    )
    currencies = t.fx_rates.select(F.col("currency").alias("currency_code")).distinct()
    lines = (
        lines.join(_key_flags(t.shoppers, "customer_key", "_c"), "customer_key", "left")
        .join(_key_flags(t.goods, "product_key", "_p"), "product_key", "left")
        .join(_key_flags(t.shops, "store_key", "_s"), "store_key", "left")
        .join(_key_flags(currencies, "currency_code", "_r", RATE_SUMMARY_MAX_ROWS), "currency_code", "left")
    )

    def problem(name: str, failed: F.Column, value: F.Column) -> F.Column:
        return F.when(failed, F.struct(F.lit(name).alias("problem"), value.cast("string").alias("value")))

    problems = F.array(
        problem("unknown_customer", F.col("_c").isNull(), F.col("customer_key")),
        problem("unknown_product", F.col("_p").isNull(), F.col("product_key")),
        problem("unknown_store", F.col("_s").isNull(), F.col("store_key")),
        problem("unknown_currency", F.col("_r").isNull(), F.col("currency_code")),
        problem("bad_order_date", parse_date("order_date").isNull(), F.col("order_date")),
    )
    found = F.filter(problems, lambda p: p.isNotNull())
    return lines.select(
        "order_number", "line_item", "file_name", F.inline(found)
    ).select("order_number", "line_item", "file_name", "problem", "value")


def table_profile(t: RetailTables) -> DataFrame:
    """Row count, and per column its type and non-null count, for the six raw tables."""
    return profile_tables({name: t.table(name) for name in RAW_SCHEMAS})


# Landing files are named sales_YYYY_MM.csv after the month they arrived in;
# only real months match, so the date built from them is always valid.
LANDING_MONTH = r"sales_([0-9]{4})_(0[1-9]|1[0-2])"


def landing_lateness(t: RetailTables) -> DataFrame:
    """Per landing file: how many lines belong to an earlier order month, and how much earlier.

    ``late_lines`` counts lines whose order month precedes the file's month;
    ``max_lag_months`` is the largest gap in months (0 when none is late);
    ``unreadable_dates`` counts lines whose order date cannot be read. Sizes
    how long reports must wait before a month's figures are final.
    """
    order_date = parse_date("order_date")
    file_month = F.make_date(
        F.regexp_extract("file_name", LANDING_MONTH, 1).try_cast("int"),
        F.regexp_extract("file_name", LANDING_MONTH, 2).try_cast("int"),
        F.lit(1),
    )
    lines = t.order_lines.select(
        "file_name",
        order_date.alias("order_date"),
        F.when(F.col("file_name").rlike(LANDING_MONTH), file_month).alias("file_month"),
    )
    lag = (F.year("file_month") - F.year("order_date")) * 12 + F.month("file_month") - F.month("order_date")
    return lines.groupBy("file_name").agg(
        F.first("file_month", ignorenulls=True).alias("file_month"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > 0, True)).alias("late_lines"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).alias("max_lag_months"),
        F.count(F.when(F.col("order_date").isNull(), True)).alias("unreadable_dates"),
    ).orderBy("file_name")
