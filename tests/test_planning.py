"""Marketing and stock figures, worked by hand or checked on held-out purchases; all rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from emporium.plans.planning import (
    customer_lifetime_value, expansion_regions, follow_up_purchases, products_bought_together, sales_cube, store_product_demand,
)
from tests.fixture import ORDER_LINES, fixture_tables, rows


@pytest.fixture(scope="module")
def t(spark):
    # Customer 2 has two orders; one more line of the first order repeats.
    return fixture_tables(spark, order_lines=[*ORDER_LINES, ORDER_LINES[0]])


def test_lifetime_value_counts_unreadable_dates_as_revenue_only(t):
    day = dt.date
    assert sorted(rows(customer_lifetime_value(t))) == [
        (2, "United States", 3660.0, day(2019, 12, 1), day(2020, 1, 1), 2, 2019, 1, 3660.0),
        (3, "Italy", 48.0, day(2020, 1, 1), day(2020, 1, 1), 1, 2020, 1, 48.0),
        (4, "United States", 0.0, day(2020, 1, 1), day(2020, 1, 1), 1, 2020, 1, 0.0),
        (5, "United States", 1200.0, None, None, 0, None, 1, 1200.0)]


def test_products_of_one_order_are_paired_once(t):
    # Five of the six orders hold a known product; 10 and 11 are each in two and share one.
    assert rows(products_bought_together(t)) == [(10, 11, "Speaker", "Speaker", 2, 2, 1, 0.2, 1.25)]


def test_cube_tells_totals_from_unknown_values(t):
    cube = {r[:6]: r[6:] for r in rows(sales_cube(t))}
    assert cube[True, True, True, None, None, None] == (6, 5, 20, 4932.0)
    assert cube[True, False, True, None, None, None] == (1, 1, 5, 0.0)  # the unknown store
    assert cube[False, True, True, None, None, None] == (1, 1, 1, 1200.0)  # the impossible date
    assert cube[False, True, True, 2020, None, None] == (4, 4, 14, 3672.0)
    assert cube[True, True, False, None, None, "Audio"] == (3, 3, 11, 132.0)
    assert (False, False, False, 2020, "Online", "Video") in cube


def test_cube_sends_each_line_once(t):
    plan = sales_cube(t)._jdf.queryExecution().optimizedPlan().toString()
    # Totals are made from the groups of whole orders and customers, not by repeating their lines in eight ways.
    assert "collect_set(group" in plan and "sequence(0, 7" not in plan and "explode([0,1,2,3,4,5,6,7])" not in plan


def test_demand_counts_months_without_sales(spark):
    lines = [(1, 1, "1/5/2020", None, 1, 1, 10, 4, "USD", "f"), (2, 1, "1/9/2020", None, 1, 1, 10, None, "USD", "f"), (3, 1, "4/1/2020", None, 1, 1, 10, 4, "USD", "f"),
             (4, 1, "2/1/2020", None, 1, 2, 11, None, "USD", "f"), (5, 1, "9/1/2021", None, 1, 77, 10, 9, "USD", "f")]
    got = sorted(rows(store_product_demand(fixture_tables(spark, order_lines=lines))))
    assert got == [(1, 10, 8, 2, 2.0, 2.0, dt.date(2020, 4, 1)), (2, 11, 0, 0, 0.0, 0.0, dt.date(2020, 2, 1))]


def test_regions_split_what_residents_spend(t):
    # The Texan store serves customers from Texas; its online orders and the German store lie elsewhere.
    assert sorted(rows(expansion_regions(t))) == [
        ("Germany", "Berlin", 0, 1, 500.0, 0.0, 0.0, 0.0), ("Germany", "Nordrhein-Westfalen", 1, 0, 0.0, 0.0, 0.0, 0.0),
        ("Italy", "Campania", 1, 0, 0.0, 0.0, 0.0, 48.0), ("United States", "Massachusetts", 1, 0, 0.0, 0.0, 0.0, 0.0),
        ("United States", "Texas", 2, 1, 1000.0, 1260.0, 3600.0, 0.0)]


def test_follow_ups_count_later_days_only(spark):
    line = lambda customer, day, product: (customer, 1, day, None, customer, 1, product, 1, "USD", "f")
    lines = [line(1, "1/1/2020", 10), line(1, "1/5/2020", 12), line(1, "1/9/2020", 12), line(2, "1/1/2020", 11), line(2, "1/4/2020", 12),
             line(3, "1/1/2020", 10), line(3, "1/1/2020", 12), line(4, "2/1/2020", 12), line(4, "2/11/2020", 10), line(5, "2/30/2020", 10), line(6, "1/1/2020", 99)]
    got = sorted(rows(follow_up_purchases(fixture_tables(spark, order_lines=[*lines, lines[0]]))))
    assert got == [("Speakers", "Televisions", 4, 2, 3.5), ("Televisions", "Speakers", 4, 1, 10.0)]
