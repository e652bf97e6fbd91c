"""Consolidation of bus timetable CSV files into one table.

The raw input has one row per CSV line: ``file_name``, ``line_number`` (1 is
the header) and ``line``. Operators order their columns differently, omit
some or add their own, so values are matched by header name, never by
position; a file whose header brings a column outside the target is refused
whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.joins import broadcast_if_small
from emporium.session import shared_dir
from emporium.sources.warehouse import append_or_create

log = logging.getLogger(__name__)

# Files are few next to their lines; their headers are broadcast while they
# stay under this many.
MAX_BROADCAST_FILES = 200_000
# Refused files named in the log; all of them are in the table of refused files.
NAMED_IN_LOG = 20


def _fields(line: F.Column, width: int) -> F.Column:
    """The CSV fields of ``line`` as an array of ``width`` texts (missing ones null).

    Comma separated, ``"`` quoting with ``""`` as an escaped quote; an empty
    field is null. Parsing runs in the JVM through ``from_csv``.
    """
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed.getField(f"f{i}") for i in range(width)])


def _header_names(line: F.Column) -> F.Column:
    """The names in a header line of any width; they may be quoted like the fields of records."""
    # With a comma put before the line, each field begins with one and no match is empty.
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(',("(?:[^"]|"")*"|[^,]*)'), 1)
    inner = lambda field: F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda field: F.when(field.rlike('^".*"$'), inner(field)).otherwise(field))


#: Columns of a bus timetable.
TIMETABLE_COLUMNS = [
    "route_name", "route_link", "bus_name", "bus_type", "departing_time", "duration", "reaching_time", "star_rating", "price", "seats_available",
]


def file_headers(bus_lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and its header's column names."""
    return bus_lines.where(F.col("line_number") == 1).select("file_name", _header_names(F.col("line")).alias("columns"))


def kept_headers(bus_lines: DataFrame) -> DataFrame:
    """``file_headers`` read once, for all steps that need them."""
    shared_dir(bus_lines.sparkSession)  # makes sure a checkpoint folder is set
    return file_headers(bus_lines).checkpoint()


def target_columns(headers: DataFrame) -> list[str]:
    """Columns of the first file's header, in ``file_name`` order."""
    first = headers.orderBy("file_name").select("columns").first()
    if first is None:
        raise ValueError("no bus file has a header line")
    return list(first["columns"])


def split_files(headers: DataFrame, target: list[str]) -> tuple[DataFrame, DataFrame]:
    """Headers of accepted files, and names of files refused for unknown columns."""
    headers = headers.withColumn(
        "_unknown", F.array_except("columns", F.array(*[F.lit(c) for c in target]))
    )
    accepted = headers.where(F.size("_unknown") == 0).select("file_name", "columns")
    rejected = headers.where(F.size("_unknown") > 0).select(
        "file_name", F.col("_unknown").alias("unknown_columns")
    )
    return accepted, rejected


def consolidate_bus_files(bus_lines: DataFrame, target: list[str] | None = None, headers: DataFrame | None = None) -> DataFrame:
    """Every record of every accepted file, its values placed by header name.

    ``target`` defaults to the first file's header. A column missing from a
    file's header is null, and so is an empty field; values stay untyped text.
    Repeated records are kept. ``headers`` reuses an earlier ``kept_headers``.
    """
    headers = kept_headers(bus_lines) if headers is None else headers
    target = target or target_columns(headers)
    accepted, _ = split_files(headers, target)
    width = max(len(target), _widest_header(headers))
    records = bus_lines.where(F.col("line_number") > 1).join(
        broadcast_if_small(accepted, MAX_BROADCAST_FILES), "file_name", "inner"
    )
    records = records.select("columns", _fields(F.col("line"), width).alias("_f"))
    return records.select(*_by_header_name(target))


def _by_header_name(target: list[str]) -> list[F.Column]:
    """The ``target`` values of a record with the fields ``_f``, in a file whose header names ``columns``."""
    values = []
    for name in target:
        pos = F.array_position("columns", name).cast("int")
        values.append(F.when(pos > 0, F.try_element_at("_f", pos)).alias(name))
    return values


def rejected_bus_files(bus_lines: DataFrame, target: list[str] | None = None, headers: DataFrame | None = None) -> DataFrame:
    """Files refused because their header names a column outside ``target``."""
    headers = kept_headers(bus_lines) if headers is None else headers
    return split_files(headers, target or target_columns(headers))[1].orderBy("file_name")


def _widest_header(headers: DataFrame) -> int:
    widest = headers.select(F.max(F.size("columns"))).first()[0]
    return int(widest or 0)


def append_bus_files(spark: SparkSession, bus_lines: DataFrame, table: str = "bus", headers: DataFrame | None = None) -> DataFrame:
    """Append the accepted files' records to ``table``, creating it from the first file if absent.

    When the table exists its columns are the target; otherwise the first
    file's header is. Refused files are logged and returned with their
    unknown columns.
    """
    headers = kept_headers(bus_lines) if headers is None else headers
    if spark.catalog.tableExists(table):
        target = [f.name for f in spark.table(table).schema.fields]
    else:
        target = target_columns(headers)
    rejected = rejected_bus_files(bus_lines, target, headers)
    for row in rejected.collect():
        log.warning("refused bus file %s: unknown columns %s", row["file_name"], list(row["unknown_columns"]))
    append_or_create(consolidate_bus_files(bus_lines, target, headers), table)
    return rejected


def folder_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per CSV file in ``folder``: ``file_path``, ``file_name`` and its header's column names; empty files have none."""
    lines = spark.read.text(folder).select("value", F.monotonically_increasing_id().alias("place"), "_metadata")
    # A file's first block is read by one task from the top, so its first line has the least place.
    first = lines.where("_metadata.file_block_start = 0").groupBy("_metadata.file_path", "_metadata.file_name").agg(F.min_by("value", "place").alias("header"))
    return first.select("file_path", "file_name", _header_names(F.regexp_replace("header", "^\ufeff", "")).alias("columns"))


def load_bus_folder(spark: SparkSession, folder: str, table: str = "bus_timetable", target: list[str] | None = None) -> DataFrame:
    """Append the records of all CSV files in ``folder`` to ``table``, their values placed by header name.

    Files are UTF-8 text with a header and one record per line; blank lines
    are skipped. ``table`` has ``file_name`` and the ``target`` columns, by
    default TIMETABLE_COLUMNS, all as text; it is created if absent, and keeps
    its earlier rows. Columns that a file lacks and empty fields are null. A
    file that names any other column is refused whole. Returns the refused
    files with their ``unknown_columns``, also stored in ``<table>_rejected``.
    """
    target = target or TIMETABLE_COLUMNS
    shared_dir(spark)  # makes sure a checkpoint folder is set
    headers = folder_headers(spark, folder).checkpoint()
    unknown = F.array_except("columns", F.array(*map(F.lit, target)))
    rejected = headers.select("file_name", unknown.alias("unknown_columns")).where(F.size("unknown_columns") > 0)
    accepted = headers.where(F.size(unknown) == 0).select("file_path", "columns")
    width = headers.agg(F.coalesce(F.max(F.size("columns")), F.lit(1))).first()[0]
    fields = [f"f{i}" for i in range(width)]
    # The reader leaves out each file's own first line; its columns keep their place in the file.
    records = spark.read.schema(", ".join(f"{f} string" for f in fields)).option("header", True).option("escape", '"').csv(folder)
    records = records.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
                             F.array(*(F.nullif(F.col(f), F.lit("")) for f in fields)).alias("_f"))
    records = records.join(broadcast_if_small(accepted, MAX_BROADCAST_FILES), "file_path")
    append_or_create(records.select("file_name", *_by_header_name(target)), table)
    append_or_create(rejected, f"{table}_rejected")
    refused = rejected.orderBy("file_name")
    for row in refused.limit(NAMED_IN_LOG).collect():
        log.warning("refused bus file %s: unknown columns %s", row["file_name"], list(row["unknown_columns"]))
    return refused
