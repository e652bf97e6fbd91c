"""Trusted sales: each order line once, with faulty ones set apart."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.cleaning import SALES_COLUMNS, clean_sales
from emporium.operators import joins
from emporium.operators.joins import fits, join_dimension
from emporium.session import shared_dir
from emporium.sources.raw import RetailTables
from emporium.sources.warehouse import WAREHOUSE_SCHEMAS, path_exists, table_location

WHITE_SPACE = " \t\n\r\f\x0b"


def _with_known(sales: DataFrame, used: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: true where ``key`` is among ``keys``, else null.

    When there are too many keys to send to every task, the few ``used`` ones
    that are unknown are looked up instead, so the sales stay where they are.
    """
    keys = keys.distinct()
    if fits(keys, joins.DEFAULT_BROADCAST_ROWS):
        return sales.join(F.broadcast(keys.withColumn(name, F.lit(True))), key, "left")
    shared_dir(sales.sparkSession)  # makes sure a checkpoint folder is set
    unknown = used.distinct().join(keys, key, "left_anti").withColumn("_unknown", F.lit(True)).checkpoint()
    sales = join_dimension(sales, unknown, key, "left")
    return sales.withColumn(name, F.when(F.col(key).isNotNull() & F.col("_unknown").isNull(), True)).drop("_unknown")


def checked_sales(t: RetailTables) -> DataFrame:
    """Typed sales rows without copies, with the ``problems`` of each, null if there are none.

    Lines with equal order number and line item are copies; should they
    differ, the least by its values stays, whatever the order or file in which
    they landed. Currency codes lose surrounding white space and are put in upper case.
    """
    rest = [c for c in SALES_COLUMNS if c not in ("order_number", "line_item")]
    sales = clean_sales(t.order_lines).withColumn("currency_code", F.upper(F.btrim("currency_code", F.lit(WHITE_SPACE))))
    sales = sales.groupBy("order_number", "line_item").agg(F.min(F.struct(*rest)).alias("row")).select("order_number", "line_item", "row.*")
    known = {"customer": (t.shoppers, "customer_key"), "product": (t.goods, "product_key"), "store": (t.shops, "store_key")}
    for name, (table, key) in known.items():
        sales = _with_known(sales, t.order_lines.select(key), table.select(key), key, name)
    currencies = t.fx_rates.select(F.col("currency").alias("currency_code")).distinct().withColumn("currency", F.lit(True))
    sales = join_dimension(sales, currencies, "currency_code", "left")
    problems = F.concat_ws(", ", *(F.when(F.col(name).isNull(), f"unknown_{name}") for name in [*known, "currency"]),
                           F.when(F.col("order_date").isNull(), "bad_order_date"), F.when(F.col("quantity").isNull(), "missing_quantity"))
    return sales.select(*SALES_COLUMNS, F.nullif(problems, F.lit("")).alias("problems"))


def load_trusted_sales(spark: SparkSession, t: RetailTables, database: str = "trusted") -> DataFrame:
    """Store sound order lines in ``<database>.sales`` and faulty ones with their problems in ``<database>.quarantine``.

    Both tables are written in one pass, partitioned by order year, into a
    fresh folder; they show the new rows only once all are written, and a run
    cut short changes nothing. Files of earlier runs stay for those who still
    read them. Returns the rows of both tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    run = table_location(spark, f"{database}.runs") + f"/{uuid.uuid4().hex}"
    sales = checked_sales(t).withColumn("kind", F.when(F.col("problems").isNull(), "sales").otherwise("quarantine"))
    sales.write.partitionBy("kind", "order_year").parquet(run)
    schema = {"sales": WAREHOUSE_SCHEMAS["sales"], "quarantine": WAREHOUSE_SCHEMAS["sales"] + ", problems string"}
    for name, columns in schema.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")  # only its entry: the files are not the catalog's own
        location = f"{run}/kind={name}"
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet PARTITIONED BY (order_year) LOCATION '{location}'")
        if path_exists(spark, location):
            spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
    both = spark.table(f"{database}.sales").withColumn("problems", F.lit(None).cast("string")).unionByName(spark.table(f"{database}.quarantine"))
    return both.select(*SALES_COLUMNS, "problems")
