"""Plan shape: reports stay in the JVM, rates are collapsed, and small sides are broadcast."""

import pytest

from emporium.plans import dashboard, insights, questions
from tests.compare import assert_same_rows
from tests.fixture import fixture_tables

REVENUE_REPORTS = [
    questions.sales_by_store_country, questions.sales_by_year, questions.sales_by_currency,
    questions.sales_by_product, questions.top_products_by_revenue, dashboard.revenue_trend,
    dashboard.product_revenue, dashboard.store_country_revenue, dashboard.currency_revenue,
    dashboard.store_cohort_performance,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REVENUE_REPORTS, ids=lambda f: f.__name__)
def test_revenue_reports_join_collapsed_rates_by_broadcast(spark, report):
    plan = _plan(report(fixture_tables(spark)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The rate table is summed per currency before it is joined.
    assert "sum(exchange" in plan


@pytest.mark.parametrize("report", [
    insights.integrated_sales, insights.convert_currency, insights.store_performance,
    dashboard.customer_purchase_metrics, questions.units_by_age_band_product,
], ids=lambda f: f.__name__)
def test_reports_have_no_python_in_the_hot_path(spark, report):
    plan = _plan(report(fixture_tables(spark)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_used_columns(spark, data_root):
    import os

    from emporium.sources.raw import RetailTables

    t = RetailTables.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(questions.sales_by_store_country(t))
    assert "ReadSchema: struct<store_key:bigint,quantity:int,currency_code:string>" in plan or (
        "struct<store_key:bigint,quantity:int,currency_code:string>" in plan
    )


def test_results_do_not_depend_on_partitioning(spark):
    t = fixture_tables(spark)
    from emporium.sources.raw import RetailTables

    shuffled = RetailTables({
        name: t.table(name).repartition(5) for name in ("order_lines", "shoppers", "goods", "shops", "fx_rates")
    })
    for report in (questions.sales_by_store_country, dashboard.customer_purchase_metrics, insights.product_profit):
        assert sorted(map(tuple, report(t).collect()), key=str) == sorted(map(tuple, report(shuffled).collect()), key=str)


def test_shuffle_joins_give_the_broadcast_results(spark, data_root, monkeypatch):
    """With no dimension small enough to broadcast, every report takes its shuffle-join path."""
    import os

    from emporium.operators import joins
    from emporium.sources.raw import RetailTables

    t = RetailTables.from_folder(spark, os.path.join(data_root, "sf0.001"))
    reports = [
        questions.units_by_age_band_product, questions.sales_by_store_country, insights.monetary_aov,
        dashboard.customer_purchase_metrics, insights.integrated_sales, insights.store_performance,
        dashboard.product_revenue,
    ]
    expected = [r(t).collect() for r in reports]
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        for report, want in zip(reports, expected):
            df = report(t)
            if report is not insights.store_performance:
                assert "SortMergeJoin" in _plan(df) or "ShuffledHashJoin" in _plan(df), report.__name__
            assert_same_rows(df.columns, df.collect(), df.columns, want)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_no_report_runs_a_window_over_all_rows(spark):
    import re

    from emporium.plans import approximate, quality

    t = fixture_tables(spark)
    reports = [
        questions.gender_share, dashboard.gender_distribution, insights.seasonal_trends,
        insights.top_products_by_store_country, insights.convert_currency, dashboard.product_popularity,
        approximate.approx_aov_percentiles, quality.unmatched_sales_keys, dashboard.aov_histogram,
    ]
    for report in reports:
        plan = _plan(report(t))
        assert not re.search(r"Window \[.*\], \[\],", plan), report.__name__
