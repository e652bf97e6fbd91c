"""Table profile: row count, and per column its type and non-null count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, data_type, rows, non_null.

    A single pass per table: one aggregate counts the rows and every column's
    non-null values, then the counts are unpivoted.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(
        F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries)
    ).select("table_name", "column_name", "data_type", "rows", "non_null")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, stacked."""
    return reduce(DataFrame.unionByName, [profile(name, df) for name, df in tables.items()])
