"""Embedding whitening: the main components of vectors, scaled so that all vary equally and independently.

Equal vectors are fitted and whitened once. Each distinct vector takes part
with a weight, the number of its copies or one, and its result is joined back
to all rows that hold it. Sums and covariances are added up where the vectors
are; only a few numbers for each pair of dimensions reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.packs import stored

#: Vectors become whole numbers, SCALE steps to a unit and OFFSET for zero, so that equal ones are found and sums are exact.
SCALE, OFFSET = 1024, 100_000
#: Largest part of a vector; sums of billions of them stay exact.
LARGEST = 1_000_000.0
#: Least share of the variance that counts as a component; less is rounding.
LEAST_SHARE = 1e-12
#: Vectors multiplied at a time.
ROWS = 4096


def whole_numbers(vector: Column) -> Column:
    """The parts of a vector as whole numbers; null if it is null or empty, or a part is null, not finite or over LARGEST."""
    fits = F.forall(vector, lambda part: F.coalesce(F.abs(part) <= LARGEST, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(vector, lambda part: F.floor(part.cast("double") * SCALE) + OFFSET))


def marks(vector: Column) -> list[Column]:
    """128 bits that tell vectors apart, for joins that need not move the vectors."""
    return [F.xxhash64(vector).alias("mark"), F.xxhash64(F.lit(1), vector).alias("mark2")]


def matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            yield rows, rows[column].flatten().to_numpy().reshape(len(rows), -1)


def added_up(vectors: DataFrame, column: str, kind: str, of_rows: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the matrix that ``of_rows`` makes of vectors and weights; each of its lines is added up by itself."""
    def in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows, values in matrices(batches, column):
            part = of_rows(values, rows["weight"].to_numpy())
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "sums": total.tolist()})

    def in_line(parts: pa.Table) -> pa.Table:
        sums = parts["sums"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(axis=0)
        return pa.table({"line": parts["line"][:1], "sums": [sums.tolist()]})

    line = f"line int, sums array<{kind}>"
    parts = vectors.select(column, "weight").mapInArrow(in_partition, line).groupBy("line").applyInArrow(in_line, line)
    return np.array([row["sums"] for row in parts.orderBy("line").collect()])


def covariance(vectors: DataFrame, column: str, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sums of ``column`` and its covariance, centred before multiplying."""
    kind = vectors.schema[column].dataType.elementType.simpleString()
    sums = added_up(vectors, column, kind, lambda values, weights: (weights @ values)[None])[0]
    mean = sums / count

    def products(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = values - mean
        return (centred * weights[:, None]).T @ centred

    return sums, added_up(vectors, column, "double", products) / count


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8, count_copies: bool = True) -> DataFrame:
    """Project vectors on the components in which they vary most, each scaled to variance one.

    With ``count_copies`` every row counts in the fit; without, each distinct
    vector counts once. Returns for each row and component, numbered from 1 by
    falling variance: ``vec_id``, ``component``, ``n`` (weight of all fitted
    vectors), ``deviation`` (squared distance of n times the whole-number vector
    from their sum; null if it exceeds a long), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of the results is from the identity at most).

    Left out are vectors that are null or empty, that hold a null or non-finite
    part or one over a million, and those of another length than most. There
    are fewer components if the vectors vary in fewer directions, and so no
    rows at all for an empty table or equal vectors.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col(column)).alias("x")).where("x is not null")
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")))
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    length, n = lengths or (0, 0)
    distinct = distinct.where(F.size("x") == length)
    sums, spread = covariance(distinct, "x", n) if n else (np.zeros(0), np.zeros((0, 0)))
    variance, directions = np.linalg.eigh(spread)
    shares = variance[::-1] / max(np.trace(spread), 1e-300)
    shares = shares[:components][shares[:components] > LEAST_SHARE]
    directions = directions[:, ::-1][:, : len(shares)] / np.sqrt(variance[::-1][: len(shares)])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "x"):
            away = n * x - sums
            exact = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((away * away).sum(axis=1), mask=~exact)
            yield pa.RecordBatch.from_arrays([part["mark"], part["mark2"], part["weight"], deviation, pa.array(((x - sums / n) @ directions).tolist())],
                                             names=["mark", "mark2", "weight", "deviation", "whitened"])

    whitened = distinct.select("x", "weight", *marks(F.col("x"))).mapInArrow(project, "mark long, mark2 long, weight long, deviation long, whitened array<double>")
    error = None
    if len(shares):
        whitened = stored(whitened)
        error = float(np.abs(covariance(whitened, "whitened", n)[1] - np.eye(len(shares))).max())
    explained = F.element_at(F.array(*map(F.lit, shares.tolist() or [0.0])), F.col("component"))
    return (rows.select("vec_id", *marks(F.col("x"))).join(whitened, ["mark", "mark2"])
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).withColumn("component", F.col("place") + 1)
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
