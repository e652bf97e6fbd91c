"""Groups of near copies by SimHash fingerprints, found with a hierarchical index in Gray order.

Two fingerprints that differ in at most k bits agree in at least one of k + 1
blocks of bits, so fingerprints meet wherever they agree in a block. There they
are sorted by Gray rank, which puts those that share many bits side by side.
Each node of the index holds the bits that all below it share, less those that
its parent holds. A search adds up the differences from the top and leaves out
a node, with all below it, once they exceed k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emporium.llm.components import connected_components
from emporium.llm.packs import bucket_count, checkpointed, stored
from emporium.llm.text_arrays import mix

SEED = 42
#: Nodes below each node of the index.
FAN = 8
#: Fingerprints that may agree in a block; where more do, they must agree in further bits to meet.
CROWD = 1 << 17
#: Pairs of a fingerprint and a node that are followed at a time.
FOLLOWED = 1 << 20
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 14


def fingerprint(data: bytes, words: int) -> int:
    """The bits that over half of a text's shingles have in their hash; zero without words."""
    found = data.lower().split()
    if not found:
        return 0
    shingle = min(words, len(found))
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    text, spans = b" ".join(found), zip(starts.tolist(), ends[shingle - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(text[a:b], SEED) for a, b in spans), "<u8")
    counts = sum(np.unpackbits(hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for at in range(0, len(hashes), COUNTED))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document, as a signed number; a null text counts as empty.

    Shingles are runs of ``words`` words with A-Z in lower case; a shorter text is one shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", words) for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints of several groups, each under a root of its own; only those of one group are compared."""

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        order = np.lexsort((gray_rank(codes), group))
        self.codes, group = codes[order], group[order]
        self.label = np.arange(len(codes))  # the least place that a fingerprint is joined with so far
        self.firsts, self.bits, self.own, self.last = [], [self.codes], [np.full(len(codes), ~np.uint64(0))], [self.label.copy()]
        ones, zeros = self.codes, self.codes
        while not self.firsts or (group[1:] == group[:-1]).any():
            start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            place = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))
            first = np.flatnonzero(place % FAN == 0)
            ones, zeros, group = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first), group[first]
            ends, shared = np.append(first[1:], len(place)), ~(ones ^ zeros)
            self.own[-1] &= ~np.repeat(shared, ends - first)
            self.firsts.append(np.append(first, len(place)))
            self.bits.append(ones)
            self.own.append(shared)
            self.last.append(self.last[-1][ends - 1])
        self.root = np.repeat(np.arange(len(group)), np.diff(np.append(0, self.last[-1] + 1)))

    def similar(self, level: int, query: np.ndarray, node: np.ndarray, differences: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints that differ in ``most`` bits at most, below the given nodes; pairs joined before are left out."""
        while True:
            differences = differences + np.bitwise_count((self.codes[query] ^ self.bits[level][node]) & self.own[level][node])
            least, largest, label = self.least[level][node], self.largest[level][node], self.label[query]
            stay = (differences <= most) & (self.last[level][node] > query) & ((least != label) | (largest != label))
            query, node, differences = query[stay], node[stay], differences[stay]
            if not level:
                yield query, node
                return
            level, first = level - 1, self.firsts[level - 1]
            below = first[node + 1] - first[node]
            node = np.arange(below.sum()) - np.repeat(np.cumsum(below) - below - first[node], below)
            query, differences = np.repeat(query, below), np.repeat(differences, below)
            if len(query) > FOLLOWED:
                for part in zip(*(np.array_split(x, -(-len(query) // FOLLOWED)) for x in (query, node, differences))):
                    yield from self.similar(level, *part, most)
                return

    def links(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Enough pairs that differ in ``most`` bits at most to join all fingerprints that such pairs join."""
        queries, done, size = np.argsort(mix(np.arange(len(self.codes), dtype=np.uint64))), 0, 1024
        while done < len(queries):
            self.least, self.largest = [self.label], [self.label]
            for first in self.firsts:
                self.least.append(np.minimum.reduceat(self.least[-1], first[:-1]))
                self.largest.append(np.maximum.reduceat(self.largest[-1], first[:-1]))
            query = queries[done : done + size]
            for pair in self.similar(len(self.firsts), query, self.root[query], np.zeros(len(query), np.uint8), most):
                self.join(*pair)
            done, size = done + size, 2 * size
        joined = np.flatnonzero(self.label != np.arange(len(self.label)))
        return self.codes[joined], self.codes[self.label[joined]]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label.copy()
        while (label[a] != label[b]).any():
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label[label] != label).any():
                label = label[label]
        self.label = label


def finer(fixed: int, most: int) -> list[int]:
    """Masks with one more block of bits fixed each; whatever differs in ``most`` bits agrees in one of them."""
    free = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    size = -(-len(free) // (most + 1))
    return [fixed | sum(free[at : at + size]) for at in range(0, len(free), size)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def meeting_places(codes: DataFrame, most: int) -> DataFrame:
    """Each fingerprint with the masks under which it is compared with those that agree in the mask's bits."""
    masks, settled = [0], None
    crowded = codes.withColumn("fixed", F.lit(0).cast("long"))
    agreed = F.col("fingerprint").bitwiseAND(F.col("fixed")).alias("agreed")
    while True:
        more = {mask: finer(mask, most) for mask in masks}
        more = F.create_map(*(x for mask, step in more.items() for x in (F.lit(signed(mask)), F.array(*(F.lit(signed(m)) for m in step)))))
        placed = crowded.select("fingerprint", F.explode(more[F.col("fixed")]).alias("fixed"))
        crowds = placed.groupBy("fixed", agreed).agg(F.count("*").alias("size")).where(
            (F.col("size") > CROWD) & (F.bit_count("fixed") < 64 - most)).drop("size")
        crowds = checkpointed(crowds)
        masks = [row["fixed"] % (1 << 64) for row in crowds.select("fixed").distinct().collect()]
        if not masks:
            return placed if settled is None else settled.unionByName(placed)
        placed = placed.withColumn("agreed", agreed)
        fits = placed.join(crowds, ["fixed", "agreed"], "left_anti").drop("agreed")
        settled = fits if settled is None else settled.unionByName(fits)
        crowded = stored(placed.join(crowds, ["fixed", "agreed"], "left_semi").drop("agreed"))


def link_fingerprints(codes: DataFrame, most: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in ``most`` bits at most; enough to join each component."""
    def within(table: pa.Table) -> pa.Table:
        code, fixed = (table[c].to_numpy().view(np.uint64) for c in ("fingerprint", "fixed"))
        order = np.lexsort((code & fixed, fixed))
        code, fixed = code[order], fixed[order]
        group = np.cumsum(np.append(True, (fixed[1:] != fixed[:-1]) | (code[1:] & fixed[1:] != code[:-1] & fixed[:-1]))) - 1
        several = np.bincount(group)[group] > 1
        a, b = GrayIndex(code[several], group[several]).links(most) if several.any() else (code[:0], code[:0])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    place = F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed")))
    dealt = meeting_places(codes, most).withColumn("bucket", F.pmod(place, F.lit(bucket_count(codes.sparkSession))).cast("int"))
    return dealt.groupBy("bucket").applyInArrow(within, "a long, b long")


def group_by_fingerprint(docs: DataFrame, words: int = 3, most: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in ``most`` bits at most, directly or through others.

    Returns for each row ``doc_id``, ``fingerprint`` in 16 hexadecimal digits and
    ``component_id``, the least ``doc_id`` of its group. Texts without words,
    null ones too, have fingerprint zero and are linked like others. A row without
    an id takes part, and a group of such rows alone has a null ``component_id``.
    """
    prints = stored(fingerprints(docs, words))
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(checkpointed(link_fingerprints(codes.select("fingerprint"), most)))
    codes = stored(codes.join(roots, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    groups = stored(codes.groupBy("root").agg(F.min("least").alias("component_id")))
    codes = codes.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(codes, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
