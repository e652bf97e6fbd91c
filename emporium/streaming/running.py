"""Running aggregates kept current as order lines stream in.

Each aggregate keeps its totals in Spark's state store, which lives in the
query's checkpoint, so the totals survive stops and restarts. No watermark
is set: lines arriving months late still update their own group.

Results are kept as a change log: in update mode each micro-batch emits only
the groups it changed, written to a folder named after the batch id (a
replayed batch rewrites the same folder, so nothing is counted twice). The
current table is the latest row of every key. Each micro-batch's write is
proportional to what changed, not to the whole result, which matters for
per-customer results.

Every SNAPSHOT_EVERY micro-batches the log starts a new section, which begins
with a snapshot of the table so far. Readers take the newest section only, so
reading costs the same after ten micro-batches and after a million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.dates import parse_date
from emporium.operators.joins import broadcast_if_small
from emporium.operators.rates import RATE_SUMMARY_MAX_ROWS, currency_rate_summary
from emporium.sources.warehouse import path_exists


# Micro-batches in one section of a change log.
SNAPSHOT_EVERY = 50


def revenue_by_year(order_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Streaming revenue per order year, valued with the summed rates of each sale's currency.

    The static rate table is collapsed to one row per currency and joined to
    the stream as a broadcast.
    """
    summary = broadcast_if_small(currency_rate_summary(fx_rates), RATE_SUMMARY_MAX_ROWS, within=fx_rates)
    lines = order_lines.select(
        F.year(parse_date("order_date")).alias("order_year"), "quantity", "currency_code"
    ).join(summary, "currency_code", "inner")
    return lines.groupBy("order_year").agg(
        F.sum(F.col("quantity") * F.col("rate_sum")).alias("total_sales")
    )


def store_daily_units(order_lines: DataFrame) -> DataFrame:
    """Streaming line count and units per store and order day; unreadable dates left out."""
    lines = order_lines.select("store_key", parse_date("order_date").alias("order_date"), "quantity")
    days = lines.groupBy("store_key", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("_units"),
        F.count("order_date").alias("_known"),
    )
    # Unreadable dates collect in a null day, left out of the result; the
    # filter is on an aggregate so it is not pushed back to a second parse.
    return days.where("_known > 0").select(
        "store_key", "order_date", "lines", F.coalesce("_units", F.lit(0)).cast("long").alias("units")
    )


def customer_metrics(order_lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Streaming distinct orders, units and units per order per known customer.

    Streaming aggregations have no distinct count, so the distinct orders come
    from a de-duplicated branch (state keyed by customer and order, spread
    over all tasks) unioned with a units branch; one aggregation then sums
    both per customer.
    """
    known = broadcast_if_small(shoppers.select("customer_key"))
    lines = order_lines.select("customer_key", "order_number", "quantity").join(known, "customer_key", "left_semi")
    orders = lines.dropDuplicates(["customer_key", "order_number"]).select(
        "customer_key", F.lit(1).alias("_order"), F.lit(None).cast("int").alias("quantity")
    )
    units = lines.select("customer_key", F.lit(0).alias("_order"), "quantity")
    totals = orders.unionByName(units).groupBy("customer_key").agg(
        F.sum("_order").alias("purchase_frequency"),
        F.sum("quantity").alias("_quantity"),
    )
    quantity = F.coalesce("_quantity", F.lit(0)).cast("long")
    return totals.select(
        "customer_key",
        F.col("purchase_frequency").cast("long").alias("purchase_frequency"),
        quantity.alias("quantity"),
        (quantity / F.col("purchase_frequency")).alias("aov"),
    )


def start_running_table(aggregate: DataFrame, log_path: str, checkpoint_path: str,
                        available_now: bool = True, interval: str = "1 minute", keys: list[str] | None = None) -> StreamingQuery:
    """Append each micro-batch's changed groups of ``aggregate`` to the change log at ``log_path``.

    Snapshots need the group ``keys``; without them the log is one section that only grows.
    """

    def append_changes(changes: DataFrame, batch_id: int) -> None:
        number = batch_id // SNAPSHOT_EVERY if keys else 0
        section = _section(log_path, number)
        if number and batch_id % SNAPSHOT_EVERY == 0:
            before = _latest_rows(changes.sparkSession, _section(log_path, number - 1), keys)
            before.write.mode("overwrite").parquet(f"{section}/snapshot")
        folder = f"{section}/batch-{batch_id:012d}"
        changes.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _section(log_path: str, number: int) -> str:
    return f"{log_path.rstrip('/')}/section-{number:09d}"


def _latest_rows(spark: SparkSession, section: str, keys: list[str]) -> DataFrame:
    log = spark.read.option("recursiveFileLookup", "true").parquet(section)
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_current(spark: SparkSession, log_path: str, keys: list[str]) -> DataFrame:
    """The current result: for every key, its row from the latest micro-batch that changed it.

    Reads the newest section whose snapshot is complete.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log_path.rstrip('/')}/section-*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    numbers = sorted((int(s.getPath().getName().removeprefix("section-")) for s in found), reverse=True)
    newest = next(n for n in numbers if n == 0 or path_exists(spark, f"{_section(log_path, n)}/snapshot/_SUCCESS"))
    return _latest_rows(spark, _section(log_path, newest), keys).drop("_batch")


# Group keys of each running aggregate.
REVENUE_BY_YEAR_KEYS = ["order_year"]
STORE_DAILY_UNITS_KEYS = ["store_key", "order_date"]
CUSTOMER_METRICS_KEYS = ["customer_key"]


def run_to_table(spark: SparkSession, aggregate: DataFrame, log_path: str, checkpoint_path: str,
                 keys: list[str]) -> DataFrame:
    """Process what has landed, then return the current result (empty when nothing has)."""
    start_running_table(aggregate, log_path, checkpoint_path, keys=keys).awaitTermination()
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], aggregate.schema)
    return read_current(spark, log_path, keys)
