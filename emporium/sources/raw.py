"""The six raw tables as the loading jobs receive them.

Dates and money arrive as text and keys as integers. ``RetailTables`` reads
each table lazily, so an analysis only touches the tables it uses, and the
Parquet scan only reads the columns and row groups the plan asks for.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        ("order_number", _L), ("line_item", _I), ("order_date", _S), ("delivery_date", _S),
        ("customer_key", _L), ("store_key", _L), ("product_key", _L), ("quantity", _I),
        ("currency_code", _S), ("file_name", _S),
    ),
    "shoppers": _schema(
        ("customer_key", _L), ("gender", _S), ("name", _S), ("city", _S), ("state_code", _S),
        ("state", _S), ("zip_code", _S), ("country", _S), ("continent", _S), ("birthday", _S),
    ),
    "goods": _schema(
        ("product_key", _L), ("product_name", _S), ("brand", _S), ("color", _S),
        ("unit_cost_usd", _S), ("unit_price_usd", _S), ("subcategory_key", _L),
        ("subcategory", _S), ("category_key", _L), ("category", _S),
    ),
    "shops": _schema(
        ("store_key", _L), ("country", _S), ("state", _S), ("square_meters", _D), ("open_date", _S),
    ),
    "fx_rates": _schema(("rate_date", _S), ("currency", _S), ("exchange", _D)),
    "bus_lines": _schema(("file_name", _S), ("line_number", _I), ("line", _S)),
}

RETAIL_TABLES = ("order_lines", "shoppers", "goods", "shops", "fx_rates")


class RetailTables:
    """Lazily loaded raw tables, by name.

    Build it from a folder of ``<name>.parquet`` tables with :meth:`from_folder`,
    or from DataFrames already at hand (tests, other sources) with the
    constructor. Attribute access (``tables.order_lines``) returns the
    DataFrame, loading it on first use.
    """

    def __init__(
        self,
        frames: dict[str, DataFrame] | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        self._frames = dict(frames or {})
        self._loader = loader

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "RetailTables":
        def load(name: str) -> DataFrame:
            return spark.read.format(fmt).load(os.path.join(folder, f"{name}.{fmt}"))

        return cls(loader=load)

    @classmethod
    def from_csv_folder(
        cls,
        spark: SparkSession,
        folder: str,
        files: dict[str, str] | None = None,
        encodings: dict[str, str] | None = None,
    ) -> "RetailTables":
        """Read the raw tables from headed CSV exports in ``folder``.

        ``files`` maps a table to its file name or glob (default
        ``<name>*.csv``, so monthly landing files ``order_lines_2020_01.csv``...
        are read together). Columns are taken by position in the raw schema's
        order and named by it. ``order_lines`` gets ``file_name`` from each
        row's source file. ``encodings`` sets a file encoding per table, e.g.
        ``{"shoppers": "ISO-8859-1"}``.
        """
        from pyspark.sql import functions as F

        files = files or {}
        encodings = encodings or {}

        def load(name: str) -> DataFrame:
            path = os.path.join(folder, files.get(name, f"{name}*.csv"))
            schema = RAW_SCHEMAS[name]
            if name == "order_lines":
                body = T.StructType([f for f in schema.fields if f.name != "file_name"])
                df = read_raw_csv(spark, path, body, encodings.get(name, "UTF-8"))
                return df.withColumn("file_name", F.col("_metadata.file_name"))
            return read_raw_csv(spark, path, schema, encodings.get(name, "UTF-8"))

        return cls(loader=load)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"no table named {name!r}")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.table(name)
        except KeyError as err:
            raise AttributeError(name) from err


# Texts that pandas' CSV reader takes as missing by default; the legacy
# loader relied on them, so the CSV reader nulls them out unless told otherwise.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_raw_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    encoding: str = "UTF-8",
    null_tokens: tuple[str, ...] = PANDAS_NULL_TOKENS,
) -> DataFrame:
    """Read headed CSV files as text columns, then null out missing-value tokens.

    Fields are read as text (or with ``schema``'s types) and quoted with ``"``
    where ``""`` is an escaped quote. A field equal to one of ``null_tokens``
    becomes null; pass an empty tuple to keep such text. Use
    ``encoding='ISO-8859-1'`` for Latin-1 exports.
    """
    from pyspark.sql import functions as F

    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", False)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return without_null_tokens(reader.csv(path), null_tokens)


def without_null_tokens(df: DataFrame, null_tokens: tuple[str, ...] = PANDAS_NULL_TOKENS) -> DataFrame:
    """Null out texts that stand for a missing value."""
    from pyspark.sql import functions as F

    texts = [field.name for field in df.schema.fields if isinstance(field.dataType, T.StringType)]
    if not null_tokens or not texts:
        return df
    return df.select(*(F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns))
