"""Moving numpy arrays between tasks: each row carries all values for one bucket of keys.

Counting or comparing billions of hashes costs far less when a batch sends one
packed row per bucket than when it sends a row per hash. Buckets are spread
over shuffle partitions like any other key, so raising
``spark.sql.shuffle.partitions`` also makes every bucket smaller.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from emporium.session import shared_dir

#: Buckets for each shuffle partition; several small ones spread more evenly than a large one.
BUCKETS_PER_PARTITION = 2
#: Bytes of text taken from a batch at a time.
TEXT_SLICE = 12 << 20


def bucket_count(spark: SparkSession) -> int:
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and go on from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write a large ``df`` as a compressed table in the shared checkpoint folder and read it from there."""
    path = shared_dir(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like ``stored``, but dealt by ``key``: grouping by it later leaves the rows in place and sends only the other side."""
    spark, name = df.sparkSession, f"table_{uuid.uuid4().hex}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(partitions, key).option("path", shared_dir(spark, name)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name goes, the files stay
    return table


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def pack(by: np.ndarray, buckets: int, /, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that has keys: ``bucket`` and the bytes of each column's values in it."""
    bucket = bucket_of(by, buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts[1:], len(bucket))
    values = {"bucket": pa.array(bucket[starts], pa.int32())}
    for name, column in columns.items():
        column = column[order]
        values[name] = pa.array([column[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.RecordBatch.from_pydict(values)


def unpack(column: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """The values of a packed column over all its rows."""
    return np.frombuffer(b"".join(v.as_py() for v in column if v.is_valid), dtype)


def low_bytes(values: np.ndarray) -> np.ndarray:
    """The lower five bytes of each value: enough to tell hashes apart within one bucket or a few texts."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :5]


def from_low_bytes(data: bytes | np.ndarray) -> np.ndarray:
    values = np.zeros((len(data) // 5, 8), np.uint8)
    values[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return values.view("<u8").ravel()


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def text_slices(batch: pa.RecordBatch, size: int = TEXT_SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch by rows so that each part holds about ``size`` bytes of text, or one longer text."""
    sizes = np.array([0 if n is None else n for n in pc.binary_length(batch["text"]).to_pylist()], np.int64)
    part = (np.cumsum(sizes) - sizes) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(sizes))):
        yield batch.slice(a, b - a)
