"""Loading jobs: the typed retail warehouse, resumable landing-file loads, SQL access."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.cleaning import (
    DEFAULT_AS_OF,
    clean_customers,
    clean_products,
    clean_rates,
    clean_sales,
    clean_stores,
)
from emporium.operators.rates import sales_revenue_base
from emporium.operators.row_ids import with_dense_id
from emporium.plans.dashboard import refresh_dashboard
from emporium.plans.questions import all_answers
from emporium.sources.raw import RetailTables
from emporium.sources.warehouse import PARTITIONING, WAREHOUSE_SCHEMAS, append_table, create_table, path_exists, stored_tables


def cleaned_tables(t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five cleaned tables under their warehouse names."""
    return {
        "sales": clean_sales(t.order_lines),
        "customers": clean_customers(t.shoppers, as_of),
        "products": clean_products(t.goods),
        "stores": clean_stores(t.shops),
        "rates": clean_rates(t.fx_rates),
    }


def load_retail_warehouse(spark: SparkSession, t: RetailTables, database: str = "retail",
                          mode: str = "append", as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Clean the five raw tables and store them as typed tables in ``database``.

    Each table is created with its fixed schema before the first write.
    ``append`` (the default) adds rows, so loading twice doubles them;
    ``overwrite`` replaces each table. Returns ``table_name`` and
    ``rows_written``, each table's row count afterwards.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name, df in cleaned_tables(t, as_of).items():
        qualified = f"{database}.{name}"
        create_table(spark, qualified, WAREHOUSE_SCHEMAS[name], PARTITIONING.get(name))
        append_table(df, qualified, mode)
        counts.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def warehouse_reports(spark: SparkSession, t: RetailTables, database: str = "reporting", dashboard: str = "reporting_dashboard",
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Load the typed warehouse, then fill the dashboard and answer the ten business questions from its tables alone.

    Both databases hold the latest run's tables. Returns ``all_answers``.
    """
    load_retail_warehouse(spark, t, database, "overwrite", as_of)
    stored = stored_tables(spark, database)
    refresh_dashboard(spark, stored, dashboard)
    return all_answers(stored)


def assign_surrogate_ids(t: RetailTables) -> DataFrame:
    """Typed sales rows with a dense 1-based ``id`` in (order_number, line_item) order."""
    sales = with_dense_id(clean_sales(t.order_lines), ["order_number", "line_item"], "id")
    return sales.select("id", *[c for c in sales.columns if c != "id"])


def register_views(spark: SparkSession, t: RetailTables, as_of: dt.date | str = DEFAULT_AS_OF) -> list[str]:
    """Register the cleaned tables as temporary views for SQL.

    Views: ``sales``, ``customers``, ``products``, ``stores``, ``rates``, and
    ``sales_revenue``, the sales already valued with their currency's summed
    rate (``rate_sum``, ``rate_rows``, ``revenue``). Joining ``sales`` to
    ``rates`` on the currency alone repeats each sale per rate row;
    ``sales_revenue`` gives the same sums without that blow-up.
    """
    names = []
    for name, df in cleaned_tables(t, as_of).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    sales_revenue_base(t.order_lines, t.fx_rates).createOrReplaceTempView("sales_revenue")
    names.append("sales_revenue")
    return names


# Revenue per store country written against the registered views.
STORE_COUNTRY_SALES_SQL = """
SELECT st.country, SUM(s.revenue) AS total_sales
FROM sales_revenue s
JOIN stores st ON s.store_key = st.store_key
GROUP BY st.country
ORDER BY total_sales DESC NULLS FIRST, st.country
"""


def run_sql(spark: SparkSession, t: RetailTables, sql: str = STORE_COUNTRY_SALES_SQL,
            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Run caller SQL over the cleaned tables registered as views."""
    register_views(spark, t, as_of)
    return spark.sql(sql)


def resume_sales_load(spark: SparkSession, order_lines: DataFrame, table_path: str, progress_path: str,
                      files_per_batch: int = 12, max_batches: int | None = None) -> DataFrame:
    """Load order lines into the typed sales table, landing file by landing file, resumably.

    The table is partitioned by ``file_name``, so every landing file is its own
    unit. Pending files are loaded in ``file_name`` order, ``files_per_batch``
    at a time, so a stop costs at most one batch. Each batch is one job that overwrites exactly its own files'
    partitions: a batch cut short leaves nothing committed, or a partition
    that the rerun replaces. After the job commits, the batch's files are
    recorded in the progress log at ``progress_path``; a restart skips
    recorded files and redoes the rest. ``max_batches`` stops early, as an
    interrupted run would.

    Returns the table as loaded so far.
    """
    done: set[str] = set()
    if path_exists(spark, progress_path):
        done = {r[0] for r in spark.read.parquet(progress_path).select("file_name").distinct().collect()}
    files = [r[0] for r in order_lines.select("file_name").distinct().orderBy("file_name").collect()]
    pending = [f for f in files if f not in done]
    batches = [pending[i:i + files_per_batch] for i in range(0, len(pending), files_per_batch)]
    for n, batch in enumerate(batches):
        if max_batches is not None and n >= max_batches:
            break
        rows = clean_sales(order_lines.where(F.col("file_name").isin(batch)), keep_file_name=True)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(table_path))
        spark.createDataFrame([(f,) for f in batch], "file_name string").write.mode("append").parquet(progress_path)
    # The schema is given so the file_name partition values stay text.
    schema = f"{WAREHOUSE_SCHEMAS['sales']}, file_name string"
    return spark.read.schema(schema).parquet(table_path)


def landing_table_name(spark: SparkSession, folder: str) -> str:
    """A table folder name tied to one source folder, so loads of different sources never mix."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return "sales_landing_" + hashlib.sha1(file_system.makeQualified(path).toString().encode()).hexdigest()[:12]
