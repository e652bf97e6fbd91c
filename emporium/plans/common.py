"""Building blocks shared by the analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.bands import age_band, age_group
from emporium.functions.dates import age_at, parse_date
from emporium.operators.cleaning import DEFAULT_AS_OF, product_prices
from emporium.operators.joins import join_dimension
from emporium.operators.rates import with_rate_totals
from emporium.sources.raw import RetailTables


def sales_lines(t: RetailTables, *cols: str) -> DataFrame:
    """Order lines with ``order_date`` parsed and ``order_year``/``order_month`` added."""
    order_date = parse_date("order_date")
    derived = {
        "order_date": order_date,
        "order_year": F.year(order_date),
        "order_month": F.month(order_date),
    }
    return t.order_lines.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in cols])


def revenue_lines(t: RetailTables, *cols: str) -> DataFrame:
    """Order lines valued as the business reports do: ``revenue = quantity x rate_sum``.

    Carries ``quantity``, ``currency_code``, ``rate_sum``, ``rate_rows`` and
    ``revenue`` plus ``cols``. Lines whose currency matches no rate drop out.
    """
    wanted = list(dict.fromkeys(["quantity", "currency_code", *cols]))
    return with_rate_totals(sales_lines(t, *wanted), t.fx_rates)


def revenue_by_day(t: RetailTables) -> DataFrame:
    """Revenue per order date and currency, with ``order_year``.

    Units are summed by the date's text first, so that one date is parsed and
    one rate looked up per day and currency instead of per line.
    """
    days = t.order_lines.groupBy("order_date", "currency_code").agg(F.sum("quantity").alias("quantity"))
    return with_rate_totals(days, t.fx_rates).withColumn("order_year", F.year(parse_date("order_date")))


def known(key: str) -> F.Column:
    """Aggregate that is 0 only for the group whose ``key`` is null.

    Dropping that group with ``where(known > 0)`` after aggregating, rather
    than filtering on the key, keeps Catalyst from pushing the filter into the
    scan, where a parsed key (such as the order year) would be parsed a
    second time for every line.
    """
    return F.count(key).alias("_known")


def customer_attributes(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: key, gender, country, age, both age bandings."""
    age = age_at(parse_date("birthday"), as_of)
    return t.shoppers.select(
        "customer_key", "gender", "country",
        age.alias("age"),
        age_band(age).alias("age_band"),
        age_group(age).alias("age_group"),
    )


def with_customers(fact: DataFrame, t: RetailTables, cols: list[str], how: str = "inner",
                   as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Join customer attributes ``cols`` on ``customer_key``.

    Customers grow with the business, so the side is broadcast only while its
    row count is within the bound; beyond it the join shuffles on the key.
    """
    dim = customer_attributes(t, as_of).select("customer_key", *cols)
    return join_dimension(fact, dim, "customer_key", how)


def with_products(fact: DataFrame, t: RetailTables, cols: list[str], how: str = "inner") -> DataFrame:
    """Join product columns ``cols`` (raw goods columns) on ``product_key``."""
    dim = t.goods.select("product_key", *cols)
    return join_dimension(fact, dim, "product_key", how)


def with_prices(fact: DataFrame, t: RetailTables, how: str = "left") -> DataFrame:
    """Join each line's unit ``price`` and ``cost`` (decimal) on ``product_key``."""
    return join_dimension(fact, product_prices(t.goods), "product_key", how)


def with_stores(fact: DataFrame, t: RetailTables, cols: list[str], how: str = "inner") -> DataFrame:
    """Join store columns ``cols`` (raw shops columns) on ``store_key``."""
    dim = t.shops.select("store_key", *cols)
    return join_dimension(fact, dim, "store_key", how)
