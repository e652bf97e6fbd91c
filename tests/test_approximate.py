"""Approximate summaries against exact answers, within their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from emporium.plans import approximate, dashboard, modeling, questions
from emporium.plans.common import sales_lines, with_stores
from emporium.sources.raw import RetailTables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return RetailTables.from_folder(spark, os.path.join(data_root, "sf0.001"))


def test_customers_by_store_country_within_five_percent(t):
    lines = with_stores(t.order_lines.select("store_key", "customer_key"), t, ["country"])
    exact = dict(lines.groupBy("country").agg(F.count_distinct("customer_key")).collect())
    got = dict(approximate.approx_customers_by_store_country(t).collect())
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, country


def test_distinct_orders_by_year_within_two_percent(t):
    lines = sales_lines(t, "order_year", "order_number").where("order_year IS NOT NULL")
    exact = dict(lines.groupBy("order_year").agg(F.count_distinct("order_number")).collect())
    got = dict(approximate.approx_distinct_orders_by_year(t).collect())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.02 * n, year


def test_aov_percentiles_fall_in_the_rank_band(t):
    values = sorted(r[0] for r in dashboard.customer_purchase_metrics(t).select("aov").collect())
    n = len(values)
    got = dict(approximate.approx_aov_percentiles(t).collect())
    assert sorted(got) == approximate.AOV_PERCENTILES
    for p, v in got.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n, p


def test_top_products_by_units_leaderboard(t):
    exact = (
        t.order_lines.join(t.goods.select("product_key", "product_name"), "product_key")
        .groupBy("product_name").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("u"))
    )
    ranked = sorted(((r[1], r[0]) for r in exact.collect()), key=lambda x: (-x[0], x[1]))
    twentieth = ranked[min(19, len(ranked) - 1)][0]
    exact_units = {name: u for u, name in ranked}
    got = approximate.approx_top_products_by_units(t).collect()
    assert len(got) == min(20, len(ranked)) and len({r[0] for r in got}) == len(got)
    for name, est in got:
        assert abs(est - exact_units[name]) <= 0.01 * exact_units[name]
        assert exact_units[name] >= 0.99 * twentieth


def test_segments_cover_every_buyer(t):
    seg = modeling.customer_segment_clusters(t, k=4)
    buyers = dashboard.customer_purchase_metrics(t)
    assert seg.count() == buyers.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_forecasts_give_twelve_months_per_series(t):
    sales = modeling.sales_forecast(t).toPandas()
    assert (sales.groupby("country").size() == 12).all()
    assert (sales["revenue_usd"] >= 0).all()
    demand = modeling.product_demand_forecast(t).toPandas()
    assert (demand.groupby("subcategory").size() == 12).all()


def test_ask_by_wording_and_name(t):
    a = questions.ask(t, "Which brands are preferred by customers?").collect()
    b = questions.ask(t, "units_by_brand").collect()
    assert a == b
    with pytest.raises(KeyError):
        questions.ask(t, "What is the meaning of sales?")


def test_shares_total_one_hundred(t):
    assert abs(sum(r[1] for r in questions.gender_share(t).collect()) - 100.0) < 1e-9
    assert abs(sum(r[2] for r in dashboard.gender_distribution(t).collect()) - 100.0) < 1e-9
