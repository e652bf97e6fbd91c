"""Operators on small hand-made tables: histograms, ranking, ids, profiles, rates."""

import datetime as dt

from pyspark.sql import functions as F
from emporium.operators.joins import broadcast_if_small, fits
from emporium.operators.profile import profile
from emporium.operators.rates import currency_rate_summary, daily_rate_calendar, with_rate_as_of
from emporium.plans import dashboard, questions
from tests.fixture import fixture_tables, rows


def test_popularity_ties_go_by_name(spark):
    names = [f"P{i:02d}" for i in range(25)]
    goods = [(i, n, "B", "C", "$1.00", "$2.00", 1, "S", 1, "K") for i, n in enumerate(names)]
    lines = [(1, 1, "1/1/2020", None, 1, 1, i, 3, "USD", "f") for i in range(25)]
    t = fixture_tables(spark, goods=goods, order_lines=lines)
    got = rows(dashboard.product_popularity(t))
    assert [n for n, _, p in got if p == "Most Popular"] == names[:10]
    assert [n for n, _, p in got if p == "Least Popular"] == names[-10:]


def test_profile_counts_non_nulls(spark):
    df = spark.createDataFrame([(1, None, ""), (2, 1.5, None)], "a bigint, b double, c string")
    assert sorted(rows(profile("t", df))) == [
        ("t", "a", "bigint", 2, 2), ("t", "b", "double", 2, 1), ("t", "c", "string", 2, 1),
    ]


def test_broadcast_only_within_bound(spark):
    df = spark.range(10)
    assert fits(df, 10) and not fits(df, 9)
    wide = df.withColumn("text", F.repeat(F.lit("x"), F.lit(20 << 20)))
    assert not fits(wide, 10) and fits(wide.limit(2), 10)
    assert "BroadcastExchange" in broadcast_if_small(df, 10).join(spark.range(100), "id")._jdf.queryExecution().executedPlan().toString()


def test_rate_summary_counts_null_rates(spark):
    t = fixture_tables(spark, fx_rates=[("1/1/2020", "USD", 1.0), ("1/2/2020", "USD", None), ("1/1/2020", "GBP", None)])
    assert sorted(rows(currency_rate_summary(t.fx_rates))) == [("GBP", None, 1), ("USD", 1.0, 2)]


def test_currency_with_only_a_null_rate(spark):
    rates = [("1/1/2020", "USD", 1.0), ("1/1/2020", "EUR", None)]
    lines = [(1, 1, "1/1/2020", None, 2, 2, 10, 4, "EUR", "f"), (2, 1, "1/1/2020", None, 2, 2, 10, 1, "USD", "f")]
    t = fixture_tables(spark, fx_rates=rates, order_lines=lines)
    assert dict(rows(questions.sales_by_currency(t))) == {"EUR": None, "USD": 1.0}
    assert dict(rows(dashboard.currency_revenue(t))) == {"EUR": 0.0, "USD": 1.0}
    assert rows(dashboard.store_cohort_performance(t)) == [(2015, 1.0, 5, 1000.0)]


def test_calendar_fills_gaps_with_the_latest_rate(spark):
    rates = [("1/1/2020", "EUR", 0.5), ("1/4/2020", "EUR", 0.7), ("1/2/2020", "GBP", 0.8), ("1/5/2020", "GBP", None),
             ("1/1/2020", "EUR", 0.5)]
    t = fixture_tables(spark, fx_rates=rates)
    got = sorted(rows(daily_rate_calendar(t.fx_rates)))
    d = dt.date
    assert got == [
        ("EUR", d(2020, 1, 1), 0.5, d(2020, 1, 1)), ("EUR", d(2020, 1, 2), 0.5, d(2020, 1, 1)),
        ("EUR", d(2020, 1, 3), 0.5, d(2020, 1, 1)), ("EUR", d(2020, 1, 4), 0.7, d(2020, 1, 4)),
        ("GBP", d(2020, 1, 2), 0.8, d(2020, 1, 2)), ("GBP", d(2020, 1, 3), 0.8, d(2020, 1, 2)),
        ("GBP", d(2020, 1, 4), 0.8, d(2020, 1, 2)),
    ]


def test_rate_as_of_after_the_last_rate_day(spark):
    t = fixture_tables(spark, fx_rates=[("1/1/2020", "EUR", 0.5), ("1/3/2020", "EUR", 0.6)])
    sales = spark.createDataFrame(
        [("EUR", dt.date(2019, 12, 31)), ("EUR", dt.date(2020, 1, 2)), ("EUR", dt.date(2021, 6, 1)),
         ("eur", dt.date(2020, 1, 2)), (None, dt.date(2020, 1, 2)), ("EUR", None)],
        "currency_code string, order_date date",
    )
    got = sorted((r[0] or "", str(r[1]), r[2]) for r in rows(with_rate_as_of(sales, t.fx_rates)))
    assert got == sorted([
        ("EUR", "2019-12-31", None), ("EUR", "2020-01-02", 0.5), ("EUR", "2021-06-01", 0.6),
        ("eur", "2020-01-02", None), ("", "2020-01-02", None), ("EUR", "None", None),
    ])


def test_landing_lateness_ignores_names_without_a_real_month(spark):
    from emporium.plans.quality import landing_lateness

    lines = [
        (1, 1, "1/5/2020", None, 1, 1, 1, 1, "USD", "sales_2020_03.csv"),
        (2, 1, "3/5/2020", None, 1, 1, 1, 1, "USD", "sales_2020_03.csv"),
        (3, 1, "bad", None, 1, 1, 1, 1, "USD", "sales_2020_03.csv"),
        (4, 1, "1/5/2020", None, 1, 1, 1, 1, "USD", "sales_2020_13.csv"),
    ]
    got = rows(landing_lateness(fixture_tables(spark, order_lines=lines)))
    assert got == [
        ("sales_2020_03.csv", dt.date(2020, 3, 1), 3, 1, 2, 1),
        ("sales_2020_13.csv", None, 1, 0, 0, 0),
    ]


def test_broadcast_bound_from_a_larger_source(spark):
    source = spark.range(100).withColumn("k", F.col("id") % 3)
    summary = source.groupBy("k").count()

    def marked(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert marked(broadcast_if_small(summary, 100, within=source))  # the source proves it
    assert marked(broadcast_if_small(summary, 5, within=source))  # the summary itself fits
    assert not marked(broadcast_if_small(summary, 2, within=source))  # neither fits


def test_shared_dir_uses_the_session_checkpoint_setting(spark):
    from emporium.session import shared_dir

    base = shared_dir(spark)
    assert base and shared_dir(spark, "a", "b").endswith("a/b")
    assert spark.sparkContext.getCheckpointDir()
