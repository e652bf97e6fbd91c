"""Groups of near copies: documents linked by the Jaccard similarity of their word shingles.

Shingles have one global order, rare ones first. Two sets that are similar
enough share at least k shingles within their prefixes, when a set of n has a
prefix of n - ceil(t * n) + k. A longer prefix costs more lookups but demands
more shared shingles, and so lets fewer candidates through; each document takes
the k with the least estimated cost.

The smaller set of a pair shares more of itself, so a shorter prefix of it is
enough: its core. A shingle in nobody's core links no one. Texts made from one
form thus never meet through the form's words unless they are really alike.

Documents that share prefix shingles are gathered into families, and each
family compares a few pivots with all its members: a first one that links most
near copies, then only those that it did not reach. A group of a million near
copies thus costs a million comparisons and a million links, not their square.
A member whose own words set it apart from all others is told by the number of
shingles that it shares with anyone, without comparing it with each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.packs import bucket_count, bucket_of, checkpointed, from_low_bytes, low_bytes, pack, stored, text_slices, unpack
from emporium.llm.text_arrays import mix, word_hashes

#: Counters for estimated shingle frequencies: a fixed size, however large the corpus.
COUNTERS = 1 << 21
COUNTER_PARTS = 32
#: Shares of its shingles that a document may demand to find in a partner's prefix, and the least number.
DEMANDS = (1 / 16, 1 / 8, 1 / 4)
LEAST_DEMAND = 8
#: Cost of comparing two whole sets, in lookups of one shingle.
COMPARE_COST = 30.0
#: Bits that mark which sets are wanted for comparison; a full map only lets more through to the join.
WANTED_BITS = 1 << 26
#: Bytes of text whose shingles a worker holds at a time; they take some twenty times as much memory.
SHINGLED_AT_ONCE = 3 << 20
#: Members of a family that are compared in one task; larger families are split.
FAMILY_SIZE = 2000
#: Members of a split family, about this many, that meet all its parts and so join the near copies of each.
COMMON_MEMBERS = 16


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles, sorted within each text, and where each text begins (one more for the end)."""
    hashes, first = word_hashes(column)
    sizes = np.diff(first)
    count = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    length = np.minimum(sizes, words)[owner]
    shingles = length.astype(np.uint64)
    for i in range(words):
        shingles = mix(shingles * np.uint64(0xD6E8FEB86659FD93) + np.where(i < length, padded[at + i], np.uint64(0)))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
    return shingles[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))


def shingled(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches, each with its texts' shingle sets."""
    for part in (part for batch in batches for part in text_slices(batch, SHINGLED_AT_ONCE)):
        yield part, *shingle_sets(part["text"], words)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Estimated number of documents for each shingle's counter."""
    def in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        for _, shingles, _ in shingled(batches, words):
            np.add.at(counters, (shingles % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        if counters.any():
            yield pa.RecordBatch.from_pydict({"part": np.arange(COUNTER_PARTS, dtype=np.int32),
                                              "counters": [c.tobytes() for c in np.split(counters, COUNTER_PARTS)]})

    def in_part(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // COUNTER_PARTS, np.float32)
        for counters in table["counters"]:
            total += np.frombuffer(counters.as_py(), np.uint32)
        return pa.table({"part": table["part"][:1], "counters": [total.tobytes()]})

    parts = docs.select("text").mapInArrow(in_batch, "part int, counters binary").groupBy("part").applyInArrow(in_part, "part int, counters binary")
    counters = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.float32)
    for row in parts.collect():
        counters[row["part"]] = np.frombuffer(row["counters"], np.float32)
    return counters.ravel()


def in_global_order(shingles: np.ndarray, first: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's shingles by doublings of their frequency, then by hash; and give the frequencies."""
    estimate = frequency[(shingles % np.uint64(len(frequency))).astype(np.int64)]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((shingles, np.log2(np.maximum(estimate, 1)).astype(np.int8), owner))
    return shingles[order], estimate[order]


def prefix_lengths(sizes: np.ndarray, demand: np.ndarray, percent: int, core: bool = False) -> np.ndarray:
    """Where to find ``demand`` shingles shared with any similar set or, for the ``core``, with one that is no smaller."""
    least = -(-2 * percent * sizes // (100 + percent)) if core else -(-percent * sizes // 100)
    return np.where(sizes > 0, sizes - least + np.minimum(demand, least), 0)


def choose_demands(estimate: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each text, how many shared prefix shingles to demand: the least of lookups plus expected comparisons."""
    sums, sizes = np.append(0.0, np.cumsum(estimate, dtype=np.float64)), np.diff(first)
    demands = np.array([demands_of(sizes, share, percent) for share in DEMANDS])
    lookups = sums[first[:-1] + prefix_lengths(sizes, demands, percent)] - sums[first[:-1]]
    best = np.argmin(lookups * (1 + COMPARE_COST / np.maximum(demands, 1)), axis=0)
    return demands[best, np.arange(len(sizes))]


def demands_of(sizes: np.ndarray, share: float, percent: int) -> np.ndarray:
    return np.minimum(np.maximum(np.ceil(share * sizes).astype(np.int64), LEAST_DEMAND), -(-percent * sizes // 100))


def set_marks(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's set; equal sets are one node from here on."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1))))
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def row_buckets(doc_ids: pa.Array, nodes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each document's own row goes: by its id too, so that copies of one text are spread."""
    ids = pa.compute.fill_null(doc_ids.cast(pa.int64()), -1).to_numpy(zero_copy_only=False).view(np.uint64)
    return bucket_of(mix(mix(ids) + nodes.view(np.uint64)), buckets)


class Family:
    """Members of one family: their sets in global order, one after another."""

    def __init__(self, nodes: np.ndarray, demands: np.ndarray, sets: list[bytes], percent: int):
        self.nodes, self.demands, self.percent = nodes, demands, percent
        self.sizes = np.array([len(s) // 5 for s in sets])
        self.first = np.append(0, np.cumsum(self.sizes))
        self.shingles = from_low_bytes(b"".join(sets))
        self.owner = np.repeat(np.arange(len(nodes)), self.sizes)
        self.in_prefix = np.arange(len(self.owner)) - self.first[self.owner] < prefix_lengths(self.sizes, demands, percent)[self.owner]
        self.prefixes, self.prefix_owner = self.shingles[self.in_prefix], self.owner[self.in_prefix]
        self.distinct, place, holders = np.unique(self.shingles, return_inverse=True, return_counts=True)
        #: How many shingles of each member any other member has.
        self.met = np.bincount(self.owner[holders[place] > 1], minlength=len(nodes))

    def linked(self, shingles: np.ndarray, demand: int, member: int | None = None) -> np.ndarray:
        """The members similar to a set, given in global order; ``member`` is its place if it is one of them."""
        # No pair can have more in common than either has in common with anyone.
        most = np.minimum(contains(self.distinct, shingles).sum(), self.sizes) if member is None else np.minimum(self.met[member], self.met)
        possible = (100 + self.percent) * most >= self.percent * (self.sizes + len(shingles))
        if not possible.any():
            return np.flatnonzero(possible)
        prefix = np.sort(shingles[: prefix_lengths(np.array([len(shingles)]), demand, self.percent)[0]])
        shared = np.bincount(self.prefix_owner[contains(prefix, self.prefixes)], minlength=len(self.nodes))
        found = np.flatnonzero(possible & (shared >= np.minimum(self.demands, demand)))
        whole = np.sort(shingles)
        if len(found) > len(self.nodes) // 4:
            common = np.bincount(self.owner[contains(whole, self.shingles)], minlength=len(self.nodes))[found]
        else:
            common = np.array([contains(whole, self.shingles[self.first[i] : self.first[i + 1]]).sum() for i in found], np.int64)
        return found[100 * common >= self.percent * (self.sizes[found] + len(shingles) - common)]

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that join all members of each component: pivots stop once the rest are in one component.

        The members that share most of themselves come first, as they reach most others.
        """
        share = self.met / np.maximum(self.sizes, 1)
        group, open_ = np.arange(len(self.nodes)), np.ones(len(self.nodes), bool)
        while True:
            largest = np.argmax(np.bincount(group))
            left = np.flatnonzero(open_ & (group != largest)) if not open_.all() else np.arange(len(group))
            if not len(left):
                return
            pivot = left[np.argmax(share[left])]
            open_[pivot] = False
            reached = np.unique(group[self.linked(self.shingles[self.first[pivot] : self.first[pivot + 1]], self.demands[pivot], pivot)])
            for other in reached[reached != group[pivot]]:
                yield int(self.nodes[pivot]), int(self.nodes[np.argmax(group == other)])
            group[np.isin(group, reached)] = group[pivot]


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def link_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` or more, directly or through others.

    Words are runs of non-space characters with A-Z in lower case; a text with
    fewer than ``words`` words is one shingle, and a null, empty or blank text
    has none and is linked with nothing. Returns, for each row of ``docs``:
    ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` of its
    group. A row without an id takes part like others, and a group of such rows alone has a null ``component_id``.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    frequency = spark.sparkContext.broadcast(shingle_frequencies(docs, words))

    def send_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shingles, first in shingled(batches, words):
            sizes, nodes = np.diff(first), set_marks(shingles, first)
            shingles, estimate = in_global_order(shingles, first, frequency.value)
            demands = choose_demands(estimate, first, percent)
            # A partner may be smaller, and so demand less, in the proportion of the least similarity.
            needed = np.minimum(percent * demands_of(sizes, DEMANDS[0], percent) // 100, 65535)
            _, one = np.unique(nodes, return_index=True)  # copies within a batch send their prefix once
            length = np.zeros(len(sizes), np.int64)
            length[one] = prefix_lengths(sizes, demands, percent)[one]
            chosen = np.arange(len(shingles)) - np.repeat(first[:-1], sizes) < np.repeat(length, sizes)
            core = np.arange(len(shingles)) - np.repeat(first[:-1], sizes) < np.repeat(prefix_lengths(sizes, demands, percent, core=True), sizes)
            owner = np.repeat(np.arange(len(sizes)), sizes)[chosen]
            packed = pack(shingles[chosen], buckets, shingle=low_bytes(shingles[chosen]), node=nodes[owner],
                          needed=needed[owner].astype(np.uint16), core=core[chosen])
            empty = pa.nulls(len(packed), pa.int64())
            yield pa.RecordBatch.from_arrays([*packed.columns, empty, empty, empty], names=SENT)
            binary = pa.nulls(len(part), pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(row_buckets(part["doc_id"], nodes, buckets)), binary, binary, binary, binary, part["doc_id"].cast(pa.int64()), pa.array(sizes), pa.array(nodes)], names=SENT)

    def gather(table: pa.Table) -> pa.Table:
        """Members of each family here, with the number of shared prefix shingles; documents pass through."""
        shingle, node, needed = from_low_bytes(unpack(table["shingle"], np.uint8)), unpack(table["node"], np.int64), unpack(table["needed"], np.uint16)
        order = np.lexsort((node, shingle))
        shingle, node, needed, core = shingle[order], node[order], needed[order], unpack(table["core"], bool)[order]
        keep = np.append(True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1]))[: len(node)]
        shingle, node, needed, core = shingle[keep], node[keep], needed[keep], core[keep]
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))[: len(node)]
        sizes = np.diff(np.append(starts, len(node)))
        links = (sizes > 1) & (np.add.reduceat(core, starts, dtype=np.int64) > 0 if len(starts) else False)
        leader, shared = np.repeat(node[starts], sizes), np.repeat(links, sizes)
        leader, node, needed = leader[shared], node[shared], needed[shared]
        order = np.lexsort((node, leader))
        leader, node, needed = leader[order], node[order], needed[order]
        starts = np.flatnonzero(np.append(True, (leader[1:] != leader[:-1]) | (node[1:] != node[:-1])))[: len(node)]
        members = pa.table({"family": leader[starts], "node": node[starts], "needed": needed[starts].astype(np.int64),
                            "shared": np.diff(np.append(starts, len(node)))})
        own = table.filter(pa.compute.is_valid(table["mark"])).select(["doc_id", "n_shingles", "mark"]).rename_columns(["doc_id", "n_shingles", "node"])
        return pa.concat_tables([members, own], promote_options="default").select(["family", "node", "needed", "shared", "doc_id", "n_shingles"])

    sent = docs.select("doc_id", "text").mapInArrow(
        send_prefixes, "bucket int, shingle binary, node binary, needed binary, core binary, doc_id long, n_shingles long, mark long")
    gathered = stored(sent.groupBy("bucket").applyInArrow(
        gather, "family long, node long, needed long, shared long, doc_id long, n_shingles long"))
    marks = gathered.where("family is null").select("doc_id", "n_shingles", "node")
    roots = connected_components(link_families(spark, docs, gathered.where("family is not null"), frequency, words, percent))
    grouped = marks.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "root", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


SENT = ["bucket", "shingle", "node", "needed", "core", "doc_id", "n_shingles", "mark"]


def link_families(spark: SparkSession, docs: DataFrame, members: DataFrame, frequency, words: int, percent: int) -> DataFrame:
    """Links between nodes that share enough prefix shingles; enough of them to join each component."""
    buckets = bucket_count(spark)
    members = members.groupBy("family", "node").agg(F.max("needed").alias("needed"), F.sum("shared").alias("shared"))
    enough = members.groupBy("node").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed")).where("shared >= needed").select("node")
    members = members.join(enough, "node", "left_semi").select("family", "node")
    sizes = members.groupBy("family").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "family").withColumn("parts", F.ceil(F.col("size") / FAMILY_SIZE).cast("int")).drop("size"))

    wanted_bits = spark.sparkContext.broadcast(bit_map(members.select("node")))  # eight flags a byte: each worker holds a copy

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shingles, first in shingled(batches, words):
            nodes = set_marks(shingles, first)
            shingles, estimate = in_global_order(shingles, first, frequency.value)
            demands = choose_demands(estimate, first, percent)
            _, one = np.unique(nodes, return_index=True)
            one = one[flagged(wanted_bits.value, nodes[one])]
            yield pa.RecordBatch.from_pydict({
                "node": nodes[one], "demand": demands[one], "shingles": pa.array([low_bytes(shingles[first[i] : first[i + 1]]).tobytes() for i in one], pa.binary())})

    sets = docs.select("text").mapInArrow(sets_of, "node long, demand long, shingles binary")
    wanted = sets.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("demand").alias("demand"), F.first("shingles").alias("shingles"))
    # The leader and a few more go to every part of a large family, so that each part's near copies meet in them.
    is_common = (F.col("parts") > 1) & (F.pmod(F.xxhash64("family", "node"), F.col("parts") * max(FAMILY_SIZE // COMMON_MEMBERS, 1)) == 0)
    placed = members.join(wanted, "node").withColumn("part", F.explode(F.when(
        (F.col("node") == F.col("family")) | is_common, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))))
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("family", "part"), F.lit(buckets)).cast("int"))

    def families(table: pa.Table) -> Iterator[tuple[tuple[int, int], Family]]:
        table = table.sort_by([("family", "ascending"), ("part", "ascending"), ("node", "ascending")])
        family, part = table["family"].to_numpy(), table["part"].to_numpy()
        starts = np.flatnonzero(np.append(True, (family[1:] != family[:-1]) | (part[1:] != part[:-1])))[: len(family)]
        for a, b in zip(starts, np.append(starts[1:], len(family))):
            rows = table.slice(a, b - a)
            yield (int(family[a]), int(part[a])), Family(rows["node"].to_numpy(), rows["demand"].to_numpy(), rows["shingles"].to_pylist(), percent)

    def within(table: pa.Table) -> pa.Table:
        return link_table([link for _, family in families(table) for link in family.links()])

    def across(table: pa.Table, left: pa.Table) -> pa.Table:
        """A link from each pivot to each component that it reaches in its family's part."""
        pivots, links = dict(families(left)) if len(left) else {}, []
        root_of = dict(zip(table["node"].to_pylist(), table["root"].to_pylist())) if pivots else {}
        for key, family in families(table) if pivots else ():
            own = pivots.get(key)
            for i in range(len(own.nodes)) if own else ():
                found = family.nodes[family.linked(own.shingles[own.first[i] : own.first[i + 1]], own.demands[i])].tolist()
                links += [(int(own.nodes[i]), node) for node in {root_of[node]: node for node in found}.values()]
        return link_table(links)

    links = checkpointed(placed.groupBy("bucket").applyInArrow(within, "a long, b long"))
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    # Members of a split family that its largest component lacks meet every part.
    roots = connected_components(links)
    rooted = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = rooted.groupBy("family", "root").count().groupBy("family").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    outside = rooted.join(largest, "family").where("root != largest").select("family", "node", "parts")
    pivots = (outside.join(wanted, "node").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("bucket", F.pmod(F.xxhash64("family", "part"), F.lit(buckets)).cast("int")))
    parts = placed.where("parts > 1").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    pivots = pivots.select(*(F.col(c).alias(c) for c in pivots.columns))  # both sides come from the same tables
    more = parts.groupBy("bucket").cogroup(pivots.groupBy("bucket")).applyInArrow(across, "a long, b long")
    return links.unionByName(more)


def bit_map(nodes: DataFrame) -> np.ndarray:
    """WANTED_BITS flags, eight in a byte; a node's is at its remainder."""
    place = F.pmod("node", F.lit(WANTED_BITS)) + 1
    parts = nodes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    flags = np.zeros(WANTED_BITS // 8, np.uint8)
    for row in parts:
        bits = np.frombuffer(row["bits"], np.uint8)
        flags[(row["part"] - 1) * len(bits) : row["part"] * len(bits)] = bits
    return flags


def flagged(flags: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    place = nodes % WANTED_BITS
    return (flags[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def link_table(links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the least ``doc_id`` of each group of near copies; all columns stay.

    Documents without words are in no group and stay, and so do rows without
    an id. Of rows that share both id and text one stays.
    """
    gone = link_documents(docs).where("component_id is not null and doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
