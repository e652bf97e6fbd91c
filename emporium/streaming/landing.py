"""Streaming loads of landing files.

Landing files are read with Spark's file source, which records in its
checkpoint which files each micro-batch took. Typed sales go to a Parquet
file sink, whose commit log makes every micro-batch land exactly once even
when the query is stopped and restarted. Bus files need their own header to
place their values, so each micro-batch is consolidated with the batch logic
and written to a folder named after the batch id; a replayed batch rewrites
the same folder, so nothing is appended twice.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emporium.operators.cleaning import clean_sales
from emporium.plans.bus import consolidate_bus_files, kept_headers, rejected_bus_files, target_columns
from emporium.sources.raw import RAW_SCHEMAS, without_null_tokens
from emporium.sources.warehouse import WAREHOUSE_SCHEMAS

log = logging.getLogger(__name__)


def landing_stream(spark: SparkSession, landing_dir: str, table: str = "order_lines",
                   fmt: str = "parquet", files_per_trigger: int = 1) -> DataFrame:
    """Stream the raw rows of ``table`` from files arriving in ``landing_dir``.

    The raw schema is given up front, so nothing is inferred while streaming.
    CSV landing files are read with a header, ``""`` as the escaped quote and
    the same missing-value tokens as :func:`read_raw_csv`; their columns are taken by position, and ``file_name`` (which a CSV file
    does not carry) is the name of the file each row came from.
    """
    schema = RAW_SCHEMAS[table]
    from_file_name = fmt == "csv" and "file_name" in schema.fieldNames()
    if from_file_name:
        schema = T.StructType([f for f in schema.fields if f.name != "file_name"])
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    stream = reader.load(landing_dir)
    if from_file_name:
        stream = stream.withColumn("file_name", F.col("_metadata.file_name"))
    return without_null_tokens(stream) if fmt == "csv" and table != "bus_lines" else stream


def start_sales_landing(order_lines: DataFrame, table_path: str, checkpoint_path: str,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append typed sales rows (with ``file_name``) to ``table_path`` as landing files arrive.

    Late lines are loaded like any other; no watermark drops them. With
    ``available_now`` the query takes what has landed and stops; otherwise it
    keeps running on a processing-time trigger.
    """
    typed = clean_sales(order_lines, keep_file_name=True)
    writer = (
        typed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def load_sales_landing(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                       fmt: str = "parquet", files_per_trigger: int = 1) -> DataFrame:
    """Load whatever has landed so far, then return the typed sales table."""
    stream = landing_stream(spark, landing_dir, fmt=fmt, files_per_trigger=files_per_trigger)
    query = start_sales_landing(stream, table_path, checkpoint_path)
    query.awaitTermination()
    # With a fixed schema the table can be read before anything has landed.
    return spark.read.schema(f"{WAREHOUSE_SCHEMAS['sales']}, file_name string").parquet(table_path)


class BusBatchWriter:
    """``foreachBatch`` sink appending consolidated bus records, one folder per micro-batch.

    The target columns are those of the existing table, or the first file's
    header (in ``file_name`` order) when the table is new. Refused files are
    logged and recorded under ``rejects_path``.
    """

    def __init__(self, table_path: str, rejects_path: str):
        self.table_path = table_path
        self.rejects_path = rejects_path

    def _target(self, spark: SparkSession, headers: DataFrame) -> list[str] | None:
        for name in _list(spark, self.table_path) if _exists(spark, self.table_path) else ():
            batch = os.path.join(self.table_path, name)
            # A batch that was cut short may have left a folder without data.
            if name.startswith("batch-") and any(file.startswith("part-") for file in _list(spark, batch)):
                return spark.read.parquet(batch).columns
        return None if headers.isEmpty() else target_columns(headers)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        headers = kept_headers(lines)
        target = self._target(spark, headers)
        if target is None:
            return
        folder = f"batch-{batch_id:012d}"
        rejected = rejected_bus_files(lines, target, headers)
        for row in rejected.collect():
            log.warning("refused bus file %s: unknown columns %s", row["file_name"], list(row["unknown_columns"]))
        rejected.write.mode("overwrite").parquet(os.path.join(self.rejects_path, folder))
        records = consolidate_bus_files(lines, target, headers)
        records.write.mode("overwrite").parquet(os.path.join(self.table_path, folder))


def load_bus_stream(spark: SparkSession, landing_dir: str, table_path: str, rejects_path: str,
                    checkpoint_path: str, fmt: str = "parquet", files_per_trigger: int = 1) -> DataFrame:
    """Append bus files that have landed to the consolidated table, then return the table.

    Each landing file must arrive whole, as one file, so its header travels
    with its records in the same micro-batch.
    """
    stream = landing_stream(spark, landing_dir, table="bus_lines", fmt=fmt, files_per_trigger=files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(BusBatchWriter(table_path, rejects_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_bus_table(spark, table_path)


def read_bus_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The consolidated bus table written by :class:`BusBatchWriter`."""
    return spark.read.option("recursiveFileLookup", "true").parquet(table_path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _list(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]
