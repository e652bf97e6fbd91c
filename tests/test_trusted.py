"""Trusted and quarantined sales; all rows are made up for the tests."""

from emporium.operators import joins
from emporium.plans.trusted import checked_sales, load_trusted_sales
from tests.fixture import ORDER_LINES, SHOPPERS, fixture_tables, rows

ODD = [
    (200, 1, "1/2/2020", "late", 2, 1, 10, 1, " usd\t", "a.csv"), (200, 1, "1/2/2020", "late", 2, 1, 10, 1, " usd\t", "b.csv"),
    (201, 1, "2020-01-02", None, 99, 98, 97, None, None, "a.csv"),
]


def test_faulty_lines_are_set_apart_with_their_reasons(spark):
    both = rows(load_trusted_sales(spark, fixture_tables(spark, order_lines=[*ORDER_LINES, *ODD]), "trusted_test"))
    problems = {(r[0], r[1]): r[-1] for r in both}
    assert len(problems) == len(both) == 9
    assert problems == {
        (100, 1): None, (100, 2): None, (101, 1): None, (102, 1): None, (103, 1): "unknown_product, unknown_store", (104, 1): "bad_order_date",
        (105, 1): "unknown_customer, unknown_currency", (200, 1): None,
        (201, 1): "unknown_customer, unknown_product, unknown_store, unknown_currency, bad_order_date, missing_quantity"}
    assert {r.order_number: r.currency_code for r in spark.table("trusted_test.sales").collect()}[200] == "USD"
    assert spark.table("trusted_test.quarantine").count() == 4


def test_order_copies_and_files_do_not_change_the_result(spark):
    tables = [fixture_tables(spark, order_lines=lines) for lines in ([*ORDER_LINES, *ODD], [*ODD[::-1], *ORDER_LINES[::-1], *ORDER_LINES])]
    first, again = (sorted(rows(load_trusted_sales(spark, t, "trusted_again")), key=str) for t in tables)
    assert first == again


def test_a_run_without_faulty_lines_leaves_an_empty_quarantine(spark):
    load_trusted_sales(spark, fixture_tables(spark, order_lines=ODD), "trusted_clean")
    assert len(rows(load_trusted_sales(spark, fixture_tables(spark, order_lines=ORDER_LINES[:3]), "trusted_clean"))) == 3
    assert spark.table("trusted_clean.quarantine").count() == 0
    assert load_trusted_sales(spark, fixture_tables(spark, order_lines=[]), "trusted_clean").count() == 0


def test_sales_stay_in_place_when_there_are_too_many_customers_to_send(spark, monkeypatch):
    tables = fixture_tables(spark, order_lines=[*ORDER_LINES, *ODD, (202, 1, "1/2/2020", None, None, 1, 10, 1, "USD", "a.csv")], shoppers=[*SHOPPERS, SHOPPERS[0]])
    expected = sorted(rows(checked_sales(tables)), key=str)
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 4)
    sales = checked_sales(tables)
    assert sorted(rows(sales), key=str) == expected and len(expected) == 10
    assert "hashpartitioning(customer_key" not in sales._jdf.queryExecution().executedPlan().toString()
