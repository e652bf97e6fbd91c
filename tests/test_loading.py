"""Warehouse loads, resumable landing-file loads, SQL over views, CSV reading."""

import os

from emporium.operators.cleaning import clean_sales
from emporium.plans.loading import landing_table_name, load_retail_warehouse, resume_sales_load, run_sql
from emporium.sources.raw import RAW_SCHEMAS, read_raw_csv
from tests.fixture import fixture_tables, rows


def test_append_doubles_and_overwrite_replaces(spark):
    t = fixture_tables(spark)
    first = dict(rows(load_retail_warehouse(spark, t, "wh_test", mode="overwrite")))
    assert first == {"sales": 7, "customers": 5, "products": 5, "stores": 3, "rates": 4}
    second = dict(rows(load_retail_warehouse(spark, t, "wh_test")))
    assert second == {k: 2 * v for k, v in first.items()}
    third = dict(rows(load_retail_warehouse(spark, t, "wh_test", mode="overwrite")))
    assert third == first
    assert spark.table("wh_test.products").schema["unit_price_usd"].dataType.simpleString() == "decimal(10,2)"
    assert spark.table("wh_test.sales").schema["order_date"].dataType.simpleString() == "date"


def test_resumed_load_equals_one_uninterrupted_load(spark, scratch_dir):
    lines = [
        (n, 1, "1/1/2020", None, 1, 1, 1, 1, "USD", f"sales_2020_{m:02d}.csv")
        for m in range(1, 8) for n in range(m * 10, m * 10 + 3)
    ]
    lines.append(lines[0])  # a repeated line inside one file
    t = fixture_tables(spark, order_lines=lines)
    table, progress = os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "progress")
    resume_sales_load(spark, t.order_lines, table, progress, files_per_batch=2, max_batches=1)
    partial = spark.read.parquet(table).count()
    assert partial == 7
    resume_sales_load(spark, t.order_lines, table, progress, files_per_batch=2, max_batches=2)
    final = resume_sales_load(spark, t.order_lines, table, progress, files_per_batch=2)
    want = clean_sales(t.order_lines, keep_file_name=True)
    assert sorted(rows(final), key=str) == sorted(rows(want), key=str)
    assert final.columns == want.columns


def test_resume_redoes_a_partly_written_file(spark, scratch_dir):
    lines = [(n, 1, "1/1/2020", None, 1, 1, 1, 1, "USD", f"f{n % 3}.csv") for n in range(30)]
    t = fixture_tables(spark, order_lines=lines)
    table, progress = os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "progress")
    # A crash after writing part of f0.csv's rows but before recording it.
    clean_sales(t.order_lines.where("file_name = 'f0.csv' AND order_number < 10"), keep_file_name=True) \
        .write.partitionBy("file_name").parquet(table)
    final = resume_sales_load(spark, t.order_lines, table, progress)
    assert final.count() == 30


def test_one_folder_has_one_table_name_however_it_is_written(spark, scratch_dir):
    assert landing_table_name(spark, scratch_dir) == landing_table_name(spark, f"file://{scratch_dir}")


def test_sql_over_registered_views(spark):
    t = fixture_tables(spark)
    got = rows(run_sql(spark, t))
    assert got == [("United States", 8.0), ("Germany", 5.0), ("Online", 3.75)]
    literal = rows(run_sql(spark, t, """
        SELECT s.currency_code, SUM(s.quantity * r.exchange) AS total FROM sales s
        JOIN rates r ON s.currency_code = r.currency_code GROUP BY s.currency_code ORDER BY 1"""))
    assert literal == [("EUR", 8.75), ("USD", 18.0)]


def test_raw_csv_nulls_tokens_and_reads_latin1(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers.csv")
    # Made-up customer rows, written in Latin-1.
    text = (
        "CustomerKey,Gender,Name,City,State Code,State,Zip Code,Country,Continent,Birthday\n"
        "3,Female,Chloé Marin,Napoli,NA,Campania,80100,Italy,Europe,1/1/1991\n"
        '4,Male,"Rao, ""Dev""",Boston,MA,Massachusetts,02108,United States,North America,\n'
    )
    with open(path, "w", encoding="iso-8859-1") as f:
        f.write(text)
    df = read_raw_csv(spark, path, encoding="ISO-8859-1")
    got = rows(df.select("Name", "State Code", "Zip Code", "Birthday"))
    assert got == [("Chloé Marin", None, "80100", "1/1/1991"), ('Rao, "Dev"', "MA", "02108", None)]
    kept = rows(read_raw_csv(spark, path, encoding="ISO-8859-1", null_tokens=()).select("State Code"))
    assert kept[0][0] == "NA"
    typed = read_raw_csv(spark, path, schema=RAW_SCHEMAS["shoppers"], encoding="ISO-8859-1")
    assert typed.schema["customer_key"].dataType.simpleString() == "bigint"


def test_refresh_writes_every_dataset(spark):
    from emporium.plans.dashboard import DATASETS, refresh_dashboard

    t = fixture_tables(spark)
    counts = dict(rows(refresh_dashboard(spark, t, "dash_test")))
    assert set(counts) == set(DATASETS)
    for name, build in DATASETS.items():
        assert counts[name] == build(t).count() == spark.table(f"dash_test.{name}").count(), name
    again = dict(rows(refresh_dashboard(spark, t, "dash_test")))
    assert again == counts


def test_tables_from_csv_exports(spark, scratch_dir):
    import csv

    from emporium.plans import questions
    from emporium.sources.raw import RetailTables
    from tests.fixture import FX_RATES, GOODS, ORDER_LINES, SHOPPERS, SHOPS

    headers = {
        "order_lines": ["Order Number", "Line Item", "Order Date", "Delivery Date", "CustomerKey", "StoreKey",
                        "ProductKey", "Quantity", "Currency Code"],
        "shoppers": ["CustomerKey", "Gender", "Name", "City", "State Code", "State", "Zip Code", "Country",
                     "Continent", "Birthday"],
        "goods": ["ProductKey", "Product Name", "Brand", "Color", "Unit Cost USD", "Unit Price USD",
                  "SubcategoryKey", "Subcategory", "CategoryKey", "Category"],
        "shops": ["StoreKey", "Country", "State", "Square Meters", "Open Date"],
        "fx_rates": ["Date", "Currency", "Exchange"],
    }
    data = {"shoppers": SHOPPERS, "goods": GOODS, "shops": SHOPS, "fx_rates": FX_RATES}
    for name, rows_ in data.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", newline="", encoding="iso-8859-1" if name == "shoppers" else "utf-8") as f:
            w = csv.writer(f)
            w.writerow(headers[name])
            w.writerows(["" if v is None else v for v in r] for r in rows_)
    for landing in sorted({r[-1] for r in ORDER_LINES}):
        with open(os.path.join(scratch_dir, f"order_lines_{landing}"), "w", newline="") as f:
            w = csv.writer(f)
            w.writerow(headers["order_lines"])
            w.writerows(["" if v is None else v for v in r[:-1]] for r in ORDER_LINES if r[-1] == landing)
    t = RetailTables.from_csv_folder(spark, scratch_dir, encodings={"shoppers": "ISO-8859-1"})
    assert t.order_lines.count() == len(ORDER_LINES)
    assert sorted(r[0] for r in t.order_lines.select("file_name").distinct().collect())[0].startswith("order_lines_sales_")
    assert rows(questions.sales_by_store_country(t)) == [("United States", 8.0), ("Germany", 5.0), ("Online", 3.75)]
    assert rows(t.shoppers.where("customer_key = 1").select("name", "city")) == [("Zoë Adler", "Köln")]
    assert rows(t.goods.where("product_key = 13").select("product_name")) == [('Mount 55", wall',)]


def test_loaders_reattach_to_tables_a_fresh_catalog_does_not_know(spark):
    """A new process starts with an empty in-memory catalog while the table files remain."""
    from emporium.plans.bus import append_bus_files
    from emporium.plans.dashboard import refresh_dashboard
    from emporium.sources.raw import RAW_SCHEMAS

    t = fixture_tables(spark)
    load_retail_warehouse(spark, t, "wh_fresh", mode="overwrite")
    refresh_dashboard(spark, t, "dash_fresh")
    bus = spark.createDataFrame([("a.csv", 1, "x,y"), ("a.csv", 2, "1,2")], RAW_SCHEMAS["bus_lines"])
    append_bus_files(spark, bus, "wh_fresh.bus")
    for table in ["wh_fresh.sales", "wh_fresh.customers", "wh_fresh.products", "wh_fresh.stores",
                  "wh_fresh.rates", "wh_fresh.bus", "dash_fresh.gender_distribution"]:
        spark.sql(f"DROP TABLE {table}")  # forget the table, keep its files
    again = dict(rows(load_retail_warehouse(spark, t, "wh_fresh")))
    assert again == {"sales": 14, "customers": 10, "products": 10, "stores": 6, "rates": 8}
    assert dict(rows(refresh_dashboard(spark, t, "dash_fresh")))["gender_distribution"] == 2
    append_bus_files(spark, bus, "wh_fresh.bus")
    assert spark.table("wh_fresh.bus").count() == 2
