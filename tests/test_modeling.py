"""Segments and forecasts, checked on made-up data with a known answer."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from emporium.plans.modeling import customer_segment_clusters, fit_monthly_forecast, forecast_series, segment_profiles
from tests.fixture import fixture_tables


def _synthetic_series(months: int, level: float, growth: float, noise: float, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    season = 1 + 0.3 * np.sin(2 * np.pi * np.arange(months) / 12)
    values = level * (1 + growth) ** np.arange(months) * season * rng.lognormal(0, noise, months)
    first = dt.date(2015, 1, 1)
    return pd.DataFrame({
        "month": [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months)],
        "value": values,
    })


def test_forecast_beats_a_flat_forecast_on_held_out_months():
    series = _synthetic_series(84, 1000.0, 0.01, 0.05, seed=3)
    train, held_out = series.iloc[:72], series.iloc[72:]
    got = fit_monthly_forecast(train, horizon=12)
    assert list(got["month"]) == list(held_out["month"])
    model_error = np.mean(np.abs(got["forecast"].to_numpy() - held_out["value"].to_numpy()) / held_out["value"].to_numpy())
    flat_error = np.mean(np.abs(train["value"].iloc[-12:].mean() - held_out["value"].to_numpy()) / held_out["value"].to_numpy())
    assert model_error < 0.1
    assert model_error < flat_error


def test_one_model_for_every_length_of_history():
    for months in (1, 6, 23, 24, 84):
        series = _synthetic_series(months, 1000.0, 0.0, 0.01, seed=months)
        got = fit_monthly_forecast(series, horizon=2)
        assert set(got["model"]) == {"trend_season"}
        assert got["forecast"].between(0.5 * series["value"].min(), 2 * series["value"].max()).all()


def test_a_discontinued_series_is_forecast_after_the_last_month_of_all():
    series = _synthetic_series(12, 50.0, 0.0, 0.01, seed=4)
    got = fit_monthly_forecast(series, horizon=2, last_month=dt.date(2018, 12, 1))
    assert list(got["month"]) == [dt.date(2019, 1, 1), dt.date(2019, 2, 1)]
    assert (got["forecast"] < 5).all()  # three years without sales


def test_forecast_series_runs_one_group_per_key(spark):
    a = _synthetic_series(36, 100.0, 0.0, 0.01, seed=1).assign(key="a")
    b = _synthetic_series(12, 50.0, 0.0, 0.01, seed=2).assign(key="b")
    df = spark.createDataFrame(pd.concat([a, b])[["key", "month", "value"]])
    got = forecast_series(df, "key", horizon=3).toPandas()
    assert got.groupby("key").size().to_dict() == {"a": 3, "b": 3}
    assert dict(got.groupby("key")["model"].first()) == {"a": "trend_season", "b": "trend_season"}
    assert set(got["month"]) == {dt.date(2018, 1, 1), dt.date(2018, 2, 1), dt.date(2018, 3, 1)}


def test_segments_separate_distinct_behaviours(spark):
    # Made-up buyers: frequent small-basket young women and rare large-basket older men.
    shoppers, lines = [], []
    for i in range(40):
        young = i < 20
        birthday = "6/1/1998" if young else "6/1/1960"
        shoppers.append((i, "Female" if young else "Male", f"C{i}", "X", "S", "S", "1", "Y", "Z", birthday))
        for order in range(12 if young else 2):
            lines.append((i * 100 + order, 1, "1/1/2020", None, i, 1, 10, 1 if young else 9, "USD", "f"))
    t = fixture_tables(spark, shoppers=shoppers, order_lines=lines)
    seg = customer_segment_clusters(t, k=2).toPandas()
    assert len(seg) == 40
    young = set(seg.loc[seg["customer_key"] < 20, "segment"])
    old = set(seg.loc[seg["customer_key"] >= 20, "segment"])
    assert len(young) == 1 and len(old) == 1 and young != old
    profiles = {r["segment"]: r for r in segment_profiles(customer_segment_clusters(t, k=2)).collect()}
    young_profile = profiles[young.pop()]
    assert young_profile["customers"] == 20 and young_profile["mean_orders"] == 12.0
    assert young_profile["male_share"] == 0.0


def test_demand_forecast_beats_last_year_on_held_out_months(spark, data_root):
    """Trained on the given tables through 2020, scored on 2021 against 'same month last year'."""
    import os

    from pyspark.sql import functions as F

    from emporium.plans.modeling import subcategory_monthly_units
    from emporium.sources.raw import RetailTables

    t = RetailTables.from_folder(spark, os.path.join(data_root, "sf0.01"))
    series = subcategory_monthly_units(t)
    train = series.where(F.col("month") < F.lit(dt.date(2021, 1, 1)))
    actual = series.where(F.year("month") == 2021).toPandas()
    forecast = forecast_series(train, "subcategory", horizon=12).toPandas()
    last_year = train.where(F.year("month") == 2020).toPandas()
    last_year["month"] = last_year["month"].map(lambda d: d.replace(year=2021))
    scored = actual.merge(forecast, on=["subcategory", "month"]).merge(
        last_year.rename(columns={"value": "naive"}), on=["subcategory", "month"]
    )
    assert len(scored) > 0

    def wape(guess):
        return float(np.abs(scored[guess] - scored["value"]).sum() / np.abs(scored["value"]).sum())

    assert wape("forecast") < wape("naive")
    assert wape("forecast") < 0.3
