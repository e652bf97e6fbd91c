"""Customer segmentation and demand forecasts.

Segments come from Spark ML's k-means over per-customer behaviour and
demographics. Forecasts aggregate the order lines to monthly series with
Spark, then fit one small model per series: a series has one row per month,
so each group handed to pandas is bounded by the length of the history, not
by the number of order lines.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.cleaning import DEFAULT_AS_OF
from emporium.plans.common import customer_attributes, known, sales_lines, with_prices, with_products, with_stores
from emporium.plans.dashboard import customer_purchase_metrics
from emporium.session import shared_dir
from emporium.sources.raw import RetailTables

SEGMENT_FEATURES = ["purchase_frequency", "aov", "age", "is_male"]

# The per-series fit runs in Python workers, which may not have this package
# installed; shipping this module's functions by value needs only numpy and
# pandas there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def customer_segment_clusters(t: RetailTables, k: int = 4, seed: int = 7,
                              as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Segment buying customers by order frequency, units per order, age and gender.

    Features are imputed (a missing age takes the mean age, an unknown gender
    sits halfway), standardised, and clustered with k-means (k-means|| start,
    fixed seed). One row per buying customer with its ``segment``.
    """
    attrs = customer_attributes(t, as_of).select(
        "customer_key", "age", "gender",
        F.when(F.col("gender") == "Male", 1.0).when(F.col("gender") == "Female", 0.0).otherwise(0.5).alias("is_male"),
    )
    data = customer_purchase_metrics(t).join(attrs, "customer_key", "left").withColumn(
        "age", F.col("age").cast("double")
    )
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["age"], outputCols=["_age"], strategy="mean"),
        VectorAssembler(inputCols=["purchase_frequency", "aov", "_age", "is_male"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
    ])
    # The imputer, the scaler and k-means each pass over the features; keep
    # them for the fit only, the segments are then computed once more lazily.
    data.persist()
    try:
        model = pipeline.fit(data)
    finally:
        data.unpersist()
    return model.transform(data).select(
        "customer_key", "purchase_frequency", "quantity", "aov", "age", "gender",
        F.col("segment").cast("int").alias("segment"),
    )


def fit_monthly_forecast(history: pd.DataFrame, horizon: int, last_month: dt.date | None = None) -> pd.DataFrame:
    """Forecast one monthly series for ``horizon`` months after ``last_month``, by default its own last.

    ``history`` has ``month`` (first day of the month) and ``value``. Months
    without sales count as 0, also those after the series' last sale. Fits
    log(1 + value) = level + trend x years + month-of-year effect by least
    squares with a penalty on trend and month effects, so both shrink towards
    none when there is little history. Returns ``month``, ``forecast`` and ``model``.
    """
    months = pd.to_datetime(history["month"]).dt.to_period("M")
    series = pd.Series(history["value"].astype(float).to_numpy(), index=months).groupby(level=0).sum()
    end = series.index.max() if last_month is None else pd.Period(last_month, freq="M")
    full = pd.period_range(series.index.min(), end, freq="M")
    series = series.reindex(full, fill_value=0.0)
    future = pd.period_range(end + 1, periods=horizon, freq="M")
    years = (np.arange(len(series) + horizon) - (len(series) - 1) / 2) / 12
    month_of_year = np.array([p.month for p in [*full, *future]])
    x = np.column_stack([np.ones_like(years), years] + [(month_of_year == m).astype(float) for m in range(1, 13)])
    past, y = x[: len(series)], np.log1p(np.clip(series.to_numpy(), 0.0, None))
    penalty = np.diag([0.0, 1.0] + [0.5] * 12)
    beta = np.linalg.solve(past.T @ past + penalty, past.T @ y)
    return pd.DataFrame({
        "month": [p.to_timestamp().date() for p in future],
        "forecast": np.clip(np.expm1(x[len(series):] @ beta), 0.0, None),
        "model": "trend_season",
    })


def forecast_series(series: DataFrame, key: str, horizon: int = 12) -> DataFrame:
    """Forecast every monthly series of ``series`` (``key``, ``month``, ``value``) from the last month of them all."""
    shared_dir(series.sparkSession)  # makes sure a checkpoint folder is set
    series = series.checkpoint()  # one row per month and key, where the history may be huge
    last_month = series.agg(F.max("month")).first()[0]
    key_type = series.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, key_type),
        T.StructField("month", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_monthly_forecast(pdf, horizon, last_month)
        out.insert(0, key, pdf[key].iloc[0])
        return out

    return series.groupBy(key).applyInPandas(fit, schema)


def monthly_totals(lines: DataFrame, key: str, value: F.Column) -> DataFrame:
    """Monthly totals of ``value`` per ``key`` as (key, month, value).

    Lines with unreadable dates form a null month, dropped after aggregating.
    """
    months = lines.groupBy(key, "order_year", "order_month").agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("double").alias("value"), known("order_year")
    )
    return months.where("_known > 0").select(
        key, F.make_date("order_year", "order_month", F.lit(1)).alias("month"), "value"
    )


def country_monthly_revenue(t: RetailTables) -> DataFrame:
    """Monthly US-dollar revenue (units x unit price) per store country."""
    lines = sales_lines(t, "order_year", "order_month", "store_key", "product_key", "quantity")
    lines = with_prices(with_stores(lines, t, ["country"]), t)
    return monthly_totals(lines, "country", F.col("quantity") * F.col("price"))


def subcategory_monthly_units(t: RetailTables) -> DataFrame:
    """Monthly units per product subcategory."""
    lines = sales_lines(t, "order_year", "order_month", "product_key", "quantity")
    lines = with_products(lines, t, ["subcategory"])
    return monthly_totals(lines, "subcategory", F.col("quantity"))


def sales_forecast(t: RetailTables, horizon: int = 12) -> DataFrame:
    """Forecast monthly US-dollar revenue per store country for the next ``horizon`` months.

    Revenue is units times unit price; lines with an unreadable date, an
    unknown store or an unknown product price add nothing.
    """
    return forecast_series(country_monthly_revenue(t), "country", horizon).select(
        "country", F.col("month").alias("forecast_month"), F.col("forecast").alias("revenue_usd"), "model"
    ).orderBy("country", "forecast_month")


def product_demand_forecast(t: RetailTables, horizon: int = 12) -> DataFrame:
    """Forecast monthly units per product subcategory for the next ``horizon`` months."""
    return forecast_series(subcategory_monthly_units(t), "subcategory", horizon).select(
        "subcategory", F.col("month").alias("forecast_month"), F.col("forecast").alias("units"), "model"
    ).orderBy("subcategory", "forecast_month")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Per segment: customers, and the mean order frequency, units per order, age and male share.

    Takes the output of :func:`customer_segment_clusters`; one row per segment,
    so the segments can be named and compared.
    """
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("purchase_frequency").alias("mean_orders"),
        F.avg("aov").alias("mean_units_per_order"),
        F.avg("age").alias("mean_age"),
        F.avg(F.when(F.col("gender") == "Male", 1.0).when(F.col("gender") == "Female", 0.0)).alias("male_share"),
    ).orderBy("segment")
