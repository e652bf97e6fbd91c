"""Nearest neighbours by inner product: inverted lists searched with an adaptive dimension scan.

Vectors are dealt to lists around centres, and each query looks into the lists
whose centres are nearest. The number of lists grows with the table; how many of
them a query reads is learnt from a sample, so that vectors in clear clusters
need few and those without any need many. There, distances are summed over blocks of rotated
dimensions. After each block a test compares the partial distance with the
query's limit, the distance of its k-th neighbour within a sample: a candidate
that is almost surely farther is dropped before its other dimensions are read.
The scores of the rest are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rotated dimensions read between two tests.
BLOCK = 16
#: Strictness of the test: a true neighbour is dropped with a chance of about one in a thousand.
TEST_WIDTH = 2.1
#: Candidates compared with all queries of a pack at a time.
CANDIDATES = 1024


def usable(vector: Column, size: int) -> Column:
    """Is a vector of the right size, without null and non-finite parts, and not zero?"""
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x)
    return F.coalesce((F.size(vector) == size) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


class Index:
    """Centres, rotation and a sample; vectors get one more part that makes all norms equal, so that near means a large inner product."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, longest: float, lists: int, neighbours: int, recall: float, rounds: int = 12):
        rng = np.random.default_rng(7)
        self.ids, self.sample, self.longest = ids, sample, longest
        points = self.extended(sample)
        self.rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0].astype(np.float32)
        self.centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(rounds):
            own = self.nearest_lists(points, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, points)
            sizes = np.bincount(own, minlength=len(sums))
            self.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], self.centres)
        self.probes = self.lists_to_read(neighbours, recall)

    def lists_to_read(self, neighbours: int, recall: float, queries: int = 1000) -> int:
        """How many lists hold a share of ``recall`` of the ``neighbours`` nearest sampled vectors of sampled queries."""
        if len(self.ids) < 2 * neighbours + 20:
            return len(self.centres)
        own = self.nearest_lists(self.extended(self.sample), 1)[:, 0]
        some = slice(None, None, len(self.ids) // queries + 1)
        rows, _ = self.in_sample(self.ids[some], self.sample[some], neighbours)
        place = np.argsort(self.nearest_lists(self.as_queries(self.sample[some]), len(self.centres)), axis=1)
        needed = np.sort(np.take_along_axis(place, own[rows], axis=1), axis=None)
        return int(needed[int(recall * (len(needed) - 1))]) + 1

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    def as_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries are scaled to the longest vector's norm, which keeps their order of neighbours."""
        scaled = vectors * (self.longest / np.linalg.norm(vectors.astype(float), axis=1))[:, None]
        return np.column_stack([scaled, np.zeros(len(vectors))]).astype(np.float32)

    def nearest_lists(self, points: np.ndarray, count: int) -> np.ndarray:
        distance = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        return np.argsort(distance, axis=1, kind="stable")[:, :count]

    def in_sample(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each query's k nearest in the sample, and the squared distance that a better one stays within."""
        points = self.extended(self.sample)
        distance = 2 * self.longest**2 - 2 * self.as_queries(queries) @ points.T
        distance[self.ids[None, :] == ids[:, None]] = np.inf
        rows = np.argsort(distance, axis=1, kind="stable")[:, :k]
        limit = np.take_along_axis(distance, rows[:, -1:], axis=1)[:, 0] if rows.shape[1] == k else np.full(len(ids), np.inf)
        return rows, limit.astype(float) * 1.0001 + 1e-6

    def scan(self, queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector that pass all tests."""
        q, v = self.as_queries(queries) @ self.rotation, self.extended(vectors) @ self.rotation
        size = q.shape[1]
        first_q, first_v = q[:, :BLOCK], v[:, :BLOCK]
        partial = (first_q**2).sum(axis=1)[:, None] + (first_v**2).sum(axis=1) - 2 * first_q @ first_v.T
        i, j = np.nonzero(partial <= self.bound(limits, min(BLOCK, size), size)[:, None])
        partial = partial[i, j]
        for at in range(BLOCK, size, BLOCK):
            partial += ((q[i, at : at + BLOCK] - v[j, at : at + BLOCK]) ** 2).sum(axis=1)
            keep = partial <= self.bound(limits, min(at + BLOCK, size), size)[i]
            i, j, partial = i[keep], j[keep], partial[keep]
        return i, j

    @staticmethod
    def bound(limits: np.ndarray, read: int, size: int) -> np.ndarray:
        return limits * (1.0 if read == size else read / size * (1 + TEST_WIDTH / np.sqrt(read)) ** 2)


def best_rows(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of each query's k best; equal scores by the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    starts = np.flatnonzero(np.append(True, query[1:] != query[:-1]))[: len(query)]
    return order[np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query)))) < k]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, *, sample_rows: int = 10_000, recall: float = 0.98) -> DataFrame:
    """Each query's ``k`` nearest other vectors by inner product, from a table of ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores are ordered by ``vec_id``. The
    centres come from a sample of a tenth of the vectors, ``sample_rows`` at most;
    every vector is indexed. About a share of ``recall`` of the nearest is found. Rows without an id, and vectors that are null, zero, of another
    size than most, or hold null or non-finite parts take no part. Rows that
    share an id count as one vector and are no neighbours of each other.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null").select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    common = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if common is None:
        return empty
    vectors = vectors.where(usable(F.col("embedding"), common["size"]))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    count, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return empty
    share = min(0.1, sample_rows / count)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("vec_id", "embedding").orderBy("vec_id").toArrow()
    if not len(sample):
        sample = vectors.select("vec_id", "embedding").limit(1).toArrow()
    lists = max(1, min(int(count**0.5 / 4), len(sample) // 8))
    index = spark.sparkContext.broadcast(Index(
        sample["vec_id"].to_numpy(), matrix(sample["embedding"].combine_chunks()), longest * 1.000001, lists, max(1, round(k * share)), recall))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, CANDIDATES * 8) for b in batches for at in range(0, len(b), CANDIDATES * 8)):
            ids, own = batch["vec_id"].to_numpy(), matrix(batch["embedding"])
            lists = index.value.nearest_lists(index.value.extended(own), 1)[:, 0]
            for number in np.unique(lists):
                for rows in np.split(np.flatnonzero(lists == number), range(CANDIDATES, int((lists == number).sum()), CANDIDATES)):
                    yield pa.RecordBatch.from_pydict({"list": [int(number)], "ids": [ids[rows].tobytes()], "vectors": [own[rows].tobytes()]})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 512) for b in batches for at in range(0, len(b), 512)):
            ids, own = batch["vec_id"].to_numpy(), matrix(batch["embedding"])
            _, limits = index.value.in_sample(ids, own, k)
            lists = index.value.nearest_lists(index.value.as_queries(own), index.value.probes)
            for number in np.unique(lists):
                rows = np.flatnonzero((lists == number).any(axis=1))
                yield pa.RecordBatch.from_pydict({"list": [int(number)], "query_ids": [ids[rows].tobytes()], "queries": [own[rows].tobytes()],
                                                  "limits": [limits[rows].tobytes()]})

    def from_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 512) for b in batches for at in range(0, len(b), 512)):
            ids, own = batch["vec_id"].to_numpy(), matrix(batch["embedding"])
            rows, _ = index.value.in_sample(ids, own, k)
            i, j = np.repeat(np.arange(len(ids)), rows.shape[1]), rows.ravel()
            yield from pairs(ids, own, index.value.ids, index.value.sample, i, j)

    def pairs(query_ids, queries, ids, own, i, j) -> Iterator[pa.RecordBatch]:
        other = query_ids[i] != ids[j]
        i, j = i[other], j[other]
        score = np.concatenate([np.zeros(0), *((queries[i[at : at + 65536]].astype(float) * own[j[at : at + 65536]]).sum(axis=1) for at in range(0, len(i), 65536))])
        best = best_rows(i, ids[j], score, k)
        yield pa.RecordBatch.from_pydict({"query_id": query_ids[i[best]], "vec_id": ids[j[best]], "score": score[best]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, kind = index.value.sample.shape[1], index.value.sample.dtype
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            own, queries = (np.frombuffer(row[c], kind).reshape(-1, size) for c in ("vectors", "queries"))
            yield from pairs(query_ids, queries, ids, own, *index.value.scan(queries, np.frombuffer(row["limits"], float), own))

    queries = vectors.where("is_query").select("vec_id", "embedding")
    dealt = vectors.select("vec_id", "embedding").mapInArrow(deal, "list long, ids binary, vectors binary")
    asked = queries.mapInArrow(ask, "list long, query_ids binary, queries binary, limits binary")
    found = dealt.join(asked, "list").mapInArrow(search, "query_id long, vec_id long, score double").unionByName(
        queries.mapInArrow(from_sample, "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
