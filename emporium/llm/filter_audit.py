"""How quality filters act together: what each one removes in every order of application.

Documents are counted by the set of filters that they fail, so the corpus is
read once however many orders there are. The survivors of every subset of
filters then follow from these few counts, and what a filter removes in any
order is the difference between two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters that are common in code and markup but rare in prose.
MARKUP = b"#$%&*|"
#: What is counted for each set of failed filters.
COUNTS = ["documents", "good", "toxic"]
RESULTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four simple filters; a null text counts as empty.

    A: under 200 words. B: fewer than half of its words are distinct. C: over 3 % of its
    characters are capitals A-Z. D: it holds a character of code or markup.
    """
    def fails(texts: pa.Array) -> pa.Array:
        failed = []
        for data, characters in zip(texts.cast(pa.binary()), pc.utf8_length(texts).to_pylist()):
            data = data.as_py() or b""
            words = data.split()  # splits at space and at tab to carriage return
            failed.append((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words))
                          + 4 * (100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * (characters or 0))
                          + 8 * (len(data.translate(None, MARKUP)) < len(data)))
        return pa.array(failed, pa.int32())

    failed = F.arrow_udf(fails, "int")(text)
    return {name: failed.bitwiseAND(F.lit(1 << i)) != 0 for i, name in enumerate("ABCD")}


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left under each subset of filters, a row for each subset's bits.

    Subsets are visited in Gray-code order: each step switches one filter on or
    off, and only documents that fail it change their number of active failures.
    """
    active = np.zeros(len(failed), np.int64)
    left, now, subset = np.zeros((1 << filters, counts.shape[1]), np.int64), counts.sum(axis=0), 0
    left[0] = now
    for step in range(1, 1 << filters):
        switched = (step & -step).bit_length() - 1
        subset ^= 1 << switched
        fails = (failed >> switched) & 1 == 1
        if subset >> switched & 1:
            now = now - counts[fails & (active == 0)].sum(axis=0)
            active[fails] += 1
        else:
            active[fails] -= 1
            now = now + counts[fails & (active == 0)].sum(axis=0)
        left[subset] = now
    return left


def steps(failed: np.ndarray, counts: np.ndarray, names: str) -> Iterator[tuple]:
    """A row for each order of the filters and step: the order, the step and the values of RESULTS."""
    left = survivors(failed, counts, len(names))
    fails = [int(counts[(failed >> i) & 1 == 1, 0].sum()) for i in range(len(names))]
    only = [int(counts[failed == 1 << i, 0].sum()) for i in range(len(names))]
    rows, removed_by = [], [0] * len(names)
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, good, toxic = (int(x) for x in left[before] - left[after])
            removed_by[i] += removed
            rows.append(("".join(names[j] for j in order), step, i, int(left[after][0]), removed, fails[i] - removed, only[i], good, toxic))
            before = after
    for order, step, i, *values in rows:
        yield order, step, *values, removed_by[i]


def failure_counts(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, Column]) -> DataFrame:
    """Documents, good and toxic ones by ``part`` and ``failed``: the filters that they fail, and as the last one being a copy.

    A document is a copy if a smaller ``doc_id`` has the same text. Texts are compared by 128 bits of hashes.
    """
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                       F.xxhash64(text).alias("mark"), F.xxhash64(F.lit(1), text).alias("mark2"))
    label = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = rows.join(label, "doc_id", "left").fillna(False, ["good", "toxic"])
    alike, kind = ["mark", "mark2"], ["part", "failed", "good", "toxic"]
    # Copies are counted before they meet: a text has one row for each kind of its documents, however many those are.
    kinds = (rows.groupBy("doc_id", *alike, *kind).agg(F.count("*").alias("rows"))
             .groupBy(*alike, *kind).agg(F.sum("rows").alias("rows"), F.min("doc_id").alias("least"), F.min_by("rows", "doc_id").alias("first"),
                                         F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("without_id")))
    is_first = F.coalesce(F.col("least") == F.min("least").over(Window.partitionBy(*alike)), F.lit(False))
    kinds = kinds.withColumn("originals", F.when(is_first, F.col("first")).otherwise(0) + F.col("without_id"))
    cells = kinds.select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("originals").alias("documents")),
        F.struct(F.lit(1 << len(filters)).alias("copy"), (F.col("rows") - F.col("originals")).alias("documents")))).alias("cell"))
    documents = F.col("cell.documents")
    return cells.groupBy("part", (F.col("failed") + F.col("cell.copy")).alias("failed")).agg(
        F.sum(documents).alias("documents"), F.sum(F.when(F.col("good"), documents).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), documents).otherwise(0)).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", filters: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """What each filter removes at each step of every order in which the filters can be applied.

    ``filters`` maps a letter to the condition under which a document fails, by
    default ``text_filters``; the letter ``copies`` stands for texts that a
    smaller ``doc_id`` has too. All orders are listed, so use seven filters at most. ``labels`` tells
    good (``quality`` 1) and toxic documents by ``doc_id``; of repeated labels one that says so is enough.

    Returns for each value of the column ``part`` (null as an empty text), ``filter_order``
    and ``step``: documents ``kept`` after the step and ``removed`` in it, ``redundant`` ones
    that fail its filter but went earlier, ``unique_fails`` that fail no other filter,
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``: all that its filter removes over all orders.
    Rows that share both id and text are no copies of each other, nor is a row without an id. An empty table gives no rows.
    """
    filters = text_filters(F.col("text")) if filters is None else filters
    names = "".join(filters) + copies
    if len(names) > 7:
        raise ValueError(f"{factorial(len(names))} orders of {len(names)} filters are too many to list")

    def orders(cells: pa.Table) -> pa.Table:
        counts = np.column_stack([cells[c].to_numpy() for c in COUNTS])
        order, step, *values = zip(*steps(cells["failed"].to_numpy(), counts, names))
        return pa.table({"part": pa.array([cells["part"][0].as_py()] * len(order), pa.string()), "filter_order": order, "step": pa.array(step, pa.int32()),
                         **dict(zip(RESULTS, values))})

    return failure_counts(docs, labels, part, filters).groupBy("part").applyInArrow(
        orders, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in RESULTS))
