"""Hand-worked results on the small dirty data set."""

from decimal import Decimal

import pytest

from emporium.operators.cleaning import clean_products
from emporium.plans import dashboard, insights, questions
from tests.fixture import AS_OF, fixture_tables, rows


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def test_gender_share(t):
    assert sorted(rows(questions.gender_share(t))) == [("Female", 60.0), ("Male", 40.0)]


def test_customers_by_country_breaks_ties_by_name(t):
    assert rows(questions.customers_by_country(t)) == [("United States", 3), ("Germany", 1), ("Italy", 1)]


def test_units_by_age_band_product_puts_unknown_age_in_last_band(t):
    got = rows(questions.units_by_age_band_product(t, as_of=AS_OF))
    assert got == [("25-34", "Speaker", 4), ("18-24", "Speaker", 3), ("18-24", "TV", 3), ("55 and above", "TV", 1)]


def test_units_by_subcategory_and_brand(t):
    assert rows(questions.units_by_subcategory(t)) == [("Speakers", 9), ("Televisions", 4)]
    assert rows(questions.units_by_brand(t)) == [("Acme", 9), ("Borealis", 4)]


def test_revenue_by_product_name_merges_keys(t):
    assert rows(questions.top_products_by_revenue(t)) == [("Speaker", 11.0), ("TV", 5.75)]
    assert rows(questions.sales_by_product(t)) == [("Speaker", 11.0), ("TV", 5.75)]
    assert rows(dashboard.product_revenue(t)) == [("Speaker", 11.0), ("TV", 5.75)]


def test_revenue_by_store_country_drops_unknown_store_and_currency(t):
    want = [("United States", 8.0), ("Germany", 5.0), ("Online", 3.75)]
    assert rows(questions.sales_by_store_country(t)) == want
    assert rows(dashboard.store_country_revenue(t)) == want
    assert rows(dashboard.geo_revenue(t)) == want


def test_sales_by_year_keeps_null_year_last(t):
    assert rows(questions.sales_by_year(t)) == [(2019, 6.0), (2020, 18.75), (None, 2.0)]
    assert rows(dashboard.revenue_trend(t)) == [(2019, 6.0), (2020, 18.75)]


def test_sales_by_currency(t):
    assert rows(questions.sales_by_currency(t)) == [("USD", 18.0), ("EUR", 8.75)]
    assert rows(dashboard.currency_revenue(t)) == [("EUR", 8.75), ("USD", 18.0)]


def test_gender_distribution(t):
    assert sorted(rows(dashboard.gender_distribution(t))) == [("Female", 3, 60.0), ("Male", 2, 40.0)]


def test_age_distribution(t):
    assert rows(dashboard.age_distribution(t, as_of=AS_OF)) == [(17, 1), (18, 1), (30, 1), (100, 1)]


def test_customer_purchase_metrics_skip_unknown_customers(t):
    got = sorted(rows(dashboard.customer_purchase_metrics(t)))
    assert got == [(2, 2, 6, 3.0), (3, 1, 4, 4.0), (4, 1, 5, 5.0), (5, 1, 1, 1.0)]


def test_histograms(t):
    assert [(b, n) for b, _, _, n in rows(dashboard.aov_histogram(t))] == [(1, 1), (11, 1), (16, 1), (20, 1)]
    assert [(b, n) for b, _, _, n in rows(dashboard.frequency_histogram(t))] == [(1, 3), (20, 1)]


def test_preferred_products(t):
    assert rows(dashboard.preferred_products(t)) == [("Speaker", 4), ("TV", 2)]


def test_customer_segments_by_key_and_by_position(t):
    by_key = sorted((k, g, s) for k, _, _, _, g, s in rows(dashboard.customer_segments(t, as_of=AS_OF)))
    assert by_key == [(2, "19-30", "Male"), (3, "31-40", "Female"), (4, None, "Male"), (5, None, "Female")]
    shifted = sorted(
        (k, g, s) for k, _, _, _, g, s in rows(dashboard.customer_segments_positional(t, as_of=AS_OF))
    )
    assert shifted == [(2, "0-18", "Female"), (3, "19-30", "Male"), (4, "31-40", "Female"), (5, None, "Male")]


def test_product_popularity_halves_overlap_with_few_names(t):
    assert rows(dashboard.product_popularity(t)) == [
        ("Speaker", 9, "Most Popular"), ("TV", 4, "Most Popular"),
        ("Speaker", 9, "Least Popular"), ("TV", 4, "Least Popular"),
    ]


def test_product_margins_and_brand_stack(t):
    assert [(k, m) for k, _, _, _, _, m in rows(dashboard.product_margins(t))] == [
        (12, 75.0), (10, 50.0), (11, 25.0), (13, None), (14, None)
    ]
    assert sorted(rows(dashboard.brand_margin_stack(t))) == [("Acme", 75.0), ("Borealis", 75.0)]


def test_category_units(t):
    assert rows(dashboard.category_units(t)) == [("Audio", "Speakers", 9), ("Video", "Televisions", 4)]


def test_store_cohort_performance_is_inflated_by_rate_rows(t):
    assert rows(dashboard.store_cohort_performance(t)) == [(2010, 11.75, 14, 6000.0), (2015, 5.0, 8, 1000.0)]


def test_money_reading_with_and_without_the_point(t):
    kept = [(k, c, p) for k, _, _, _, c, p, *_ in rows(clean_products(t.goods))]
    assert kept == [
        (10, Decimal("6.00"), Decimal("12.00")), (11, Decimal("9.00"), Decimal("12.00")),
        (12, Decimal("300.00"), Decimal("1200.00")), (13, Decimal("1.50"), Decimal("0.00")),
        (14, None, Decimal("5.00")),
    ]
    stripped = [(k, c, p) for k, _, _, _, c, p, *_ in rows(clean_products(t.goods, keep_point=False))]
    assert stripped == [
        (10, 600, 1200), (11, 900, 1200), (12, 30000, 120000), (13, 15, 0), (14, None, 500),
    ]


def test_convert_currency_uses_the_rate_in_force(t):
    got = sorted(
        (n, None if u is None else float(u), loc)
        for n, _, _, _, u, _, loc in rows(insights.convert_currency(t))
    )
    assert got == [
        (100, 12.0, 12.0), (100, 24.0, 24.0), (101, 3600.0, 1800.0), (102, 48.0, 24.0),
        (103, None, None), (104, 1200.0, None), (105, 24.0, None),
    ]
