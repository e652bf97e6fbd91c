"""Joins to dimension tables, broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows and in bytes of its values, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 128 << 20


FIXED_WIDTH = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date", "timestamp", "decimal")


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and BROADCAST_BYTES of values.

    Every task counts its own rows and adds up the lengths of its texts, and
    only these sums travel; a Parquet table without texts is counted without
    decoding its columns. (A limit would funnel up to ``max_rows`` rows per
    partition into one task.)
    """
    texts = [F.octet_length(F.col(f"`{name}`").cast("string")) for name, kind in df.dtypes if not kind.startswith(FIXED_WIDTH)]
    length = sum((F.coalesce(text, F.lit(0)) for text in texts), F.lit(0))
    rows, size = (df.agg(F.count(F.lit(1)), F.sum(length)).first()) if texts else (df.count(), 0)
    return rows <= max_rows and 8 * len(df.columns) * rows + (size or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, within: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it ``fits`` in ``max_rows`` rows.

    A larger side is left to the planner: a sort-merge join on the key, where
    adaptive execution still splits skewed partitions or broadcasts at run
    time once the side's real size is known. ``max_rows`` defaults to
    ``DEFAULT_BROADCAST_ROWS``.

    ``within`` is a table with at least as many rows as ``df`` (the table it
    was aggregated from, say); counting it is often cheaper, and when it fits,
    so does ``df``. Otherwise ``df`` itself is counted.
    """
    bound = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    small = (within is not None and fits(within, bound)) or fits(df, bound)
    return F.broadcast(df) if small else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when small."""
    return fact.join(broadcast_if_small(dim, max_rows), on=on, how=how)
