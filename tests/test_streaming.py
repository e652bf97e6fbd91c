"""Streaming loads and running aggregates, stopped and restarted between landing files."""

import os

from pyspark.sql import functions as F

from emporium.operators.cleaning import clean_sales
from emporium.plans import dashboard, questions
from emporium.sources.raw import RAW_SCHEMAS
from emporium.streaming import landing, running
from tests.fixture import fixture_tables, rows

# Made-up order lines in four landing files, one line months late and one repeated.
LINES = [
    (1, 1, "1/3/2020", None, 2, 1, 10, 2, "USD", "sales_2020_01.csv"),
    (1, 2, "1/3/2020", None, 2, 1, 11, 1, "USD", "sales_2020_01.csv"),
    (1, 2, "1/3/2020", None, 2, 1, 11, 1, "USD", "sales_2020_01.csv"),
    (2, 1, "2/9/2020", None, 3, 2, 12, None, "EUR", "sales_2020_02.csv"),
    (3, 1, "3/1/2020", None, 9, 0, 10, 4, "EUR", "sales_2020_03.csv"),
    (4, 1, "bad", None, 2, 1, 10, 1, "usd", "sales_2020_03.csv"),
    (5, 1, "1/20/2020", None, 2, 1, 12, 6, "EUR", "sales_2020_06.csv"),
]


def _land(spark, rows_, folder):
    """Write each landing file as its own Parquet file, as files would arrive."""
    df = spark.createDataFrame(rows_, RAW_SCHEMAS["order_lines"])
    for name in sorted({r[-1] for r in rows_}):
        df.where(F.col("file_name") == name).drop("file_name").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"file_name={name}")
        )


def test_sales_landing_survives_a_restart(spark, scratch_dir):
    land, table, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "sales", "ckpt"))
    _land(spark, LINES[:3], land)
    first = landing.load_sales_landing(spark, land, table, ckpt)
    assert first.count() == 3
    _land(spark, LINES[3:], land)
    final = landing.load_sales_landing(spark, land, table, ckpt)
    want = clean_sales(spark.createDataFrame(LINES, RAW_SCHEMAS["order_lines"]), keep_file_name=True)
    assert sorted(rows(final.select(*want.columns)), key=str) == sorted(rows(want), key=str)


def test_running_aggregates_match_the_batch_results(spark, scratch_dir):
    t = fixture_tables(spark, order_lines=LINES)
    land = os.path.join(scratch_dir, "landing")
    _land(spark, LINES[:4], land)

    builders = {
        "years": (lambda s: running.revenue_by_year(s, t.fx_rates), running.REVENUE_BY_YEAR_KEYS),
        "days": (running.store_daily_units, running.STORE_DAILY_UNITS_KEYS),
        "customers": (lambda s: running.customer_metrics(s, t.shoppers), running.CUSTOMER_METRICS_KEYS),
    }

    def run(name, spec):
        build, keys = spec
        stream = landing.landing_stream(spark, land)
        return running.run_to_table(
            spark, build(stream), os.path.join(scratch_dir, name), os.path.join(scratch_dir, name + "_ckpt"), keys
        )

    for name, spec in builders.items():
        run(name, spec)
    _land(spark, LINES[4:], land)
    years = run("years", builders["years"])
    days = run("days", builders["days"])
    customers = run("customers", builders["customers"])

    assert sorted(rows(years), key=str) == sorted(rows(questions.sales_by_year(t)), key=str)
    assert sorted(rows(customers)) == sorted(rows(dashboard.customer_purchase_metrics(t)))
    assert sorted((r[0], str(r[1]), r[2], r[3]) for r in rows(days)) == sorted([
        (1, "2020-01-03", 3, 4), (2, "2020-02-09", 1, 0), (0, "2020-03-01", 1, 4), (1, "2020-01-20", 1, 6),
    ])


def test_bus_stream_appends_each_file_once(spark, scratch_dir):
    files = {
        "a_bus_details_00.csv": ["route,fare", "X to Y,3", "X to Y,3"],
        "b_bus_details_00.csv": ["fare,route", "4,Y to Z"],
        "c_bus_details_00.csv": ["route,fare,wifi", "Z to X,5,yes"],
    }
    land = os.path.join(scratch_dir, "landing")
    paths = [os.path.join(scratch_dir, d) for d in ("bus", "rejected", "ckpt")]
    for name in sorted(files):
        data = [(i + 1, line) for i, line in enumerate(files[name])]
        spark.createDataFrame(data, "line_number int, line string").coalesce(1).write.parquet(
            os.path.join(land, f"file_name={name}")
        )
        table = landing.load_bus_stream(spark, land, *paths)
    got = sorted(tuple(r) for r in table.collect())
    assert table.columns == ["route", "fare"]
    assert got == [("X to Y", "3"), ("X to Y", "3"), ("Y to Z", "4")]
    assert rows(spark.read.option("recursiveFileLookup", "true").parquet(paths[1]).select("file_name")) == [
        ("c_bus_details_00.csv",)
    ]


def test_csv_landing_files_take_their_file_name(spark, scratch_dir):
    import csv

    land, table, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "sales", "ckpt"))
    os.makedirs(land)
    header = ["Order Number", "Line Item", "Order Date", "Delivery Date", "CustomerKey", "StoreKey",
              "ProductKey", "Quantity", "Currency Code"]
    for name in sorted({r[-1] for r in LINES}):
        with open(os.path.join(land, name), "w", newline="") as f:
            w = csv.writer(f)
            w.writerow(header)
            w.writerows(["" if v is None else v for v in r[:-1]] for r in LINES if r[-1] == name)
    got = landing.load_sales_landing(spark, land, table, ckpt, fmt="csv", files_per_trigger=2)
    want = clean_sales(spark.createDataFrame(LINES, RAW_SCHEMAS["order_lines"]), keep_file_name=True)
    assert sorted(rows(got.select(*want.columns)), key=str) == sorted(rows(want), key=str)


def test_bus_stream_goes_on_after_a_first_batch_without_data(spark, scratch_dir):
    table, rejects = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "rejects")
    os.makedirs(os.path.join(table, "batch-000000000000", "_temporary"))
    # A made-up timetable file.
    lines = spark.createDataFrame([("a.csv", 1, "route,fare"), ("a.csv", 2, "Oslo to Moss,3")], RAW_SCHEMAS["bus_lines"])
    landing.BusBatchWriter(table, rejects)(lines, 0)
    assert rows(landing.read_bus_table(spark, table)) == [("Oslo to Moss", "3")]


def test_sales_landing_is_empty_before_files_arrive(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    loaded = landing.load_sales_landing(spark, folder, os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "progress"))
    assert loaded.count() == 0 and "order_year" in loaded.columns


def test_running_tables_are_read_from_their_newest_section(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", 3)
    land, log, progress = (os.path.join(scratch_dir, d) for d in ("landing", "log", "progress"))
    keys = running.STORE_DAILY_UNITS_KEYS
    expected = {}
    for day in range(1, 9):  # a micro-batch for each file; day 1 changes in each of them
        lines = [(day, n, f"1/{d}/2020", None, 1, 1, 10, day, "USD", f"{day}.csv") for n, d in enumerate({1, day})]
        for line in lines:
            expected[line[2]] = expected.get(line[2], 0) + day
        spark.createDataFrame(lines, RAW_SCHEMAS["order_lines"]).coalesce(1).write.mode("append").parquet(land)
        stream = landing.landing_stream(spark, land)
        now = running.run_to_table(spark, running.store_daily_units(stream), log, progress, keys)
        assert {f"{r.order_date.month}/{r.order_date.day}/2020": r.units for r in now.collect()} == expected
    assert sorted(os.listdir(log)) == ["section-000000000", "section-000000001", "section-000000002"]
    assert all("section-000000002" in file for file in now.inputFiles())
    os.rename(f"{log}/section-000000002/snapshot/_SUCCESS", f"{log}/section-000000002/snapshot/_unfinished")  # as after a stop while it was written
    assert all("section-000000001" in file for file in running.read_current(spark, log, keys).inputFiles())
