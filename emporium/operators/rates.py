"""Exchange-rate operators.

The business reports value a sale as ``quantity x exchange`` joined on the
currency code alone, so each sale is repeated once per rate row of its
currency. Every consumer only sums, so the rates are collapsed first to one
row per currency (``rate_sum`` and ``rate_rows``) and joined to the sales as a
broadcast: the same totals as the many-to-many join, with one output row per
sale instead of one per sale and rate day.

The dated operators (daily calendar, as-of lookup) serve real currency
conversion at the rate in force on the order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.cleaning import clean_rates, clean_sales
from emporium.operators.joins import broadcast_if_small

# The collapsed rate table has one row per currency code, so a generous row
# bound still keeps the broadcast tiny.
RATE_SUMMARY_MAX_ROWS = 100_000
# A daily calendar has one row per currency and day of the rate history.
CALENDAR_MAX_ROWS = 5_000_000


def currency_rate_summary(fx_rates: DataFrame) -> DataFrame:
    """Per currency text: the sum of its exchange rates and its number of rate rows.

    Repeated rows count each time; a null rate adds nothing to ``rate_sum`` but
    still counts in ``rate_rows``, because the row-per-rate join repeats the
    sale for it too.
    """
    return fx_rates.groupBy(F.col("currency").alias("currency_code")).agg(
        F.sum("exchange").alias("rate_sum"),
        F.count(F.lit(1)).alias("rate_rows"),
    )


def with_rate_totals(sales: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Attach ``rate_sum``, ``rate_rows`` and ``revenue = quantity x rate_sum``.

    ``sales`` needs ``currency_code`` and ``quantity``. Lines whose code is null
    or equals no rate currency exactly drop out, as in the inner join they
    stand for.
    """
    summary = broadcast_if_small(currency_rate_summary(fx_rates), RATE_SUMMARY_MAX_ROWS, within=fx_rates)
    return sales.join(summary, "currency_code", "inner").withColumn(
        "revenue", F.col("quantity") * F.col("rate_sum")
    )


def sales_revenue_base(order_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Typed sales with their currency's summed rate, rate-row count and revenue."""
    base = with_rate_totals(clean_sales(order_lines), fx_rates)
    return base.select(
        "order_number", "line_item", "order_date", "delivery_date", "customer_key",
        "store_key", "product_key", "quantity", "currency_code", "order_year",
        "rate_sum", "rate_rows", "revenue",
    )


def usable_rates(fx_rates: DataFrame) -> DataFrame:
    """Dated rates with a readable date and a known value, one row per currency and day."""
    rates = clean_rates(fx_rates).where(
        F.col("rate_date").isNotNull() & F.col("exchange").isNotNull()
    )
    # Rows of one currency and day are copies; max() keeps one deterministically.
    return rates.groupBy("currency_code", "rate_date").agg(F.max("exchange").alias("exchange"))


def daily_rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """Gap-free daily rates per currency, each day carrying the latest known rate.

    Each currency runs from its earliest usable rate date to the latest usable
    rate date of any currency. Every rate row is valid until the day before the
    currency's next rate row, so the days are generated from ranges rather than
    joined against a separate calendar.
    """
    rates = usable_rates(fx_rates)
    last_day = rates.select(F.max("rate_date")).scalar()
    by_day = Window.partitionBy("currency_code").orderBy("rate_date")
    valid_to = F.coalesce(F.date_sub(F.lead("rate_date").over(by_day), 1), last_day)
    spans = rates.select(
        "currency_code",
        F.col("rate_date").alias("source_date"),
        F.col("exchange").alias("rate"),
        valid_to.alias("valid_to"),
    )
    return spans.select(
        "currency_code",
        F.explode(F.sequence("source_date", "valid_to")).alias("rate_date"),
        "rate",
        "source_date",
    )


def latest_rates(fx_rates: DataFrame) -> DataFrame:
    """Per currency, its last usable rate date and that day's rate."""
    rates = usable_rates(fx_rates)
    return rates.groupBy("currency_code").agg(
        F.max("rate_date").alias("last_rate_date"),
        F.max_by("exchange", "rate_date").alias("last_rate"),
    )


def first_rates(fx_rates: DataFrame) -> DataFrame:
    """Per currency, the rate of its earliest usable rate row."""
    rates = usable_rates(fx_rates)
    return rates.groupBy("currency_code").agg(F.min_by("exchange", "rate_date").alias("first_rate"))


def with_rate_as_of(
    sales: DataFrame,
    fx_rates: DataFrame,
    date_col: str = "order_date",
    rate_col: str = "rate",
) -> DataFrame:
    """Attach the rate in force on each sale's date (the latest on or before it).

    An as-of join written as two equi-joins: the daily calendar answers every
    date inside the rate history, and the per-currency latest rate answers
    dates after it. Both sides are bounded by the rate history, not by the
    sales, and are broadcast behind a size check. Dates before a currency's
    first rate, null dates and null or unknown codes get a null rate.
    """
    calendar = daily_rate_calendar(fx_rates).select(
        "currency_code", F.col("rate_date").alias("_day"), F.col("rate").alias("_day_rate")
    )
    latest = latest_rates(fx_rates)
    joined = (
        sales.join(
            broadcast_if_small(calendar, CALENDAR_MAX_ROWS),
            (sales["currency_code"] == calendar["currency_code"]) & (sales[date_col] == calendar["_day"]),
            "left",
        )
        .drop(calendar["currency_code"])
        .join(broadcast_if_small(latest, RATE_SUMMARY_MAX_ROWS, within=fx_rates), "currency_code", "left")
    )
    rate = F.coalesce(
        F.col("_day_rate"),
        F.when(F.col(date_col) > F.col("last_rate_date"), F.col("last_rate")),
    )
    return joined.withColumn(rate_col, rate).drop("_day", "_day_rate", "last_rate_date", "last_rate")
