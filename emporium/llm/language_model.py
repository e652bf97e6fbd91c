"""Scores of texts under a word-pair language model held in a log-frequency Bloom filter.

Word and pair counts are gathered over all training documents. The filter
stores no counts: an entry of level q is inserted as (entry, 1) to (entry, q),
where q is the logarithm of its count, and a reader probes level after level
until one is absent. The filter holds every word and pair and grows with their
number, so it is equally exact for any corpus.

For a small corpus the filter goes to every worker. The exact word score needs
the true count of every word: frequent words, a bounded number, are looked up in
a table that goes to every worker too; the rest are joined by key, which stays
balanced because none of them is frequent.

For a larger corpus the filter stays in parts. Slices of texts send their words
and pairs once, to be counted; each part answers with their levels and counts,
and the texts themselves stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.packs import bucket_count, bucket_of, checkpointed, pack, stored, stored_by, text_slices, totals, unpack
from emporium.llm.text_arrays import mix, word_hashes

#: Stands for the end of a text.
END = np.uint64(0x656E64)
#: Each quantised level covers counts up to this many times the last level's.
LEVEL_RATIO = 1.5
PROBES = 4
#: Bits of the filter for each level of each entry; about one absent entry in eighty is taken for present.
BITS = 10
#: The share of the pair estimate in a probability; the word estimate has the rest.
PAIR_WEIGHT = 0.25


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Keys of neighbouring words: entry i stands for words i - 1 and i; the first is not a pair."""
    previous = np.concatenate([words[:1], words[:-1]])
    return mix(previous * np.uint64(0xD6E8FEB86659FD93) + words) & ~np.uint64(0xFFFF)


def upper_bytes(keys: np.ndarray) -> np.ndarray:
    """Pair keys use 48 bits, so six bytes of each are enough to send."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, 2:]


def from_upper_bytes(data: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(data) // 6, 8), np.uint8)
    keys[:, 2:] = data.reshape(-1, 6)
    return keys.view(np.uint64).ravel()


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words, an end after each text; and where each text begins (one more for the end)."""
    words, first = word_hashes(column)
    stream = np.insert(words, first[1:], END)
    return stream, first + np.arange(len(first))


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_RATIO) + 1e-9).astype(np.int64)


def probe_places(keys: np.ndarray, level: int, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """Bit positions, within the filter part that ``keys`` belong to, of an entry at a level."""
    x = mix(keys + np.asarray([level], np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = mix(x) | np.uint64(1)
    for i in range(PROBES):
        yield (x + np.uint64(i) * step) % bits


class LogFrequencyFilter:
    """Bits in one part for each bucket of keys; a part is as large as its entries need."""

    def __init__(self, parts: list[bytes]):
        sizes = np.array([len(part) for part in parts], np.uint64)
        self.data, self.bits, self.starts = np.frombuffer(b"".join(parts), np.uint8), sizes * np.uint64(8), np.cumsum(sizes) - sizes

    @staticmethod
    def part(keys: np.ndarray, level: np.ndarray) -> bytes:
        size = int(level.sum(dtype=np.int64)) * BITS // 8 + 1
        bits = np.zeros(size * 8, bool)
        for q in range(1, int(level.max(initial=0)) + 1):
            keys, level = keys[level >= q], level[level >= q]
            for place in probe_places(keys, q, np.uint64(size * 8)):
                bits[place] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Each key's level; 0 if the filter lacks it."""
        level, left, q = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        bucket = bucket_of(keys, len(self.bits))
        while len(left):
            q += 1
            found, start = np.ones(len(left), bool), self.starts[bucket[left]]
            for place in probe_places(keys[left], q, self.bits[bucket[left]]):
                found &= (self.data[start + (place >> np.uint64(3))] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[found]
            level[left] = q
        return level


def estimates(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that each level covers; none for level 0."""
    return np.where(level > 0, LEVEL_RATIO ** (level - 0.5), 0.0)


def token_scores(first: np.ndarray, token: np.ndarray, guess: np.ndarray, pair_level: np.ndarray, below: float) -> np.ndarray:
    """The log10 probability of each token; ``token`` numbers its word, and ``guess`` has the words' estimated counts."""
    single = (guess + 0.5) / below
    before = guess[np.concatenate([token[:1], token[:-1]])]
    before[first[:-1]] = 0
    pair = estimates(pair_level) / np.maximum(before, 1.0)
    # Only a known word says anything about the next one.
    weight = np.where(before > 0, PAIR_WEIGHT, 0.0)
    return np.log10(weight * np.minimum(pair, 1.0) + (1 - weight) * np.minimum(single[token], 1.0))


def count_entries(docs: DataFrame) -> DataFrame:
    """Per bucket, the packed counts of all words, and the part of the filter with all words and pairs."""
    buckets = bucket_count(docs.sparkSession)

    def in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, first = token_stream(part["text"])
                pairs = np.delete(pair_keys(words), first[:-1])
                for is_pair, keys in ((False, words), (True, pairs)):
                    keys, counts = np.unique(keys, return_counts=True)
                    packed = pack(keys, buckets, keys=upper_bytes(keys) if is_pair else keys, counts=counts.astype(np.uint32))
                    yield packed.add_column(1, "is_pair", pa.array([is_pair] * len(packed)))

    def in_bucket(table: pa.Table) -> pa.Table:
        words, pairs = table.filter(pc.invert(table["is_pair"])), table.filter(table["is_pair"])
        keys, counts = totals(unpack(words["keys"], np.uint64), unpack(words["counts"], np.uint32).astype(np.int64))
        pair_keys, pair_counts = totals(from_upper_bytes(unpack(pairs["keys"], np.uint8)), unpack(pairs["counts"], np.uint32).astype(np.int64))
        part = LogFrequencyFilter.part(np.concatenate([keys, pair_keys]), levels(np.concatenate([counts, pair_counts])))
        return pa.table({
            "bucket": table["bucket"][:1], "words": [len(keys)], "tokens": [int(counts.sum())], "word_keys": [keys.tobytes()],
            "word_counts": [counts.tobytes()], "part": [part]})

    packs = docs.select("text").mapInArrow(in_batch, "bucket int, is_pair boolean, keys binary, counts binary")
    return packs.groupBy("bucket").applyInArrow(in_bucket, "bucket int, words long, tokens long, word_keys binary, word_counts binary, part binary")


def whole_filter(entries: DataFrame) -> LogFrequencyFilter:
    parts = {row["bucket"]: bytes(row["part"]) for row in entries.select("bucket", "part").toLocalIterator()}
    return LogFrequencyFilter([parts.get(bucket, b"\0") for bucket in range(bucket_count(entries.sparkSession))])


def read_slice(texts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


def stored_slices(docs: DataFrame) -> DataFrame:
    """Slices of the documents, each compressed in a row of its own. Their names are random, so they are written once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(part)
            yield pa.RecordBatch.from_pydict({"slice": [uuid.uuid4().hex], "texts": [sink.getvalue().to_pybytes()]})

    return stored_by(docs.mapInArrow(cut, "slice string, texts binary"), "slice")


def levels_and_counts(slices: DataFrame) -> DataFrame:
    """For each slice and bucket, the levels and the counts in training of the slice's words, and the levels of its pairs.

    Values are in the order of their keys. ``tokens`` and ``words`` are the bucket's numbers of training tokens and distinct ones.
    """
    buckets = bucket_count(slices.sparkSession)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, texts in ((name, read_slice(texts)) for batch in batches for name, texts in zip(batch["slice"], batch["texts"])):
            stream, first = token_stream(texts["text"])
            learnt = np.repeat(1 - np.array(texts["held_out"].to_pylist(), np.int64), np.diff(first))
            for is_pair, keys, counts in ((False, stream, learnt), (True, np.delete(pair_keys(stream), first[:-1]), np.delete(learnt, first[:-1]))):
                keys, counts = totals(keys, counts)
                packed = pack(keys, buckets, keys=upper_bytes(keys) if is_pair else keys, counts=counts.astype(np.uint32))
                yield packed.add_column(0, "slice", pa.array([name.as_py()] * len(packed), pa.string())).add_column(2, "is_pair", pa.array([is_pair] * len(packed), pa.bool_()))

    def answer(table: pa.Table) -> pa.Table:
        sides = []
        for is_pair in (False, True):
            rows = table.filter(pc.equal(table["is_pair"], is_pair))
            keys = from_upper_bytes(unpack(rows["keys"], np.uint8)) if is_pair else unpack(rows["keys"], np.uint64)
            keys, place = np.unique(keys, return_inverse=True)
            sides.append((rows, keys, place, np.bincount(place, unpack(rows["counts"], np.uint32), len(keys)).astype(np.int64)))
        known = [(keys[counts > 0], counts[counts > 0]) for _, keys, _, counts in sides]
        keys, counts = map(np.concatenate, zip(*known))
        model, answers = LogFrequencyFilter([LogFrequencyFilter.part(keys, levels(counts))]), []
        for (rows, keys, place, counts), is_pair in zip(sides, (False, True)):
            ends = np.cumsum(pc.binary_length(rows["counts"]).to_numpy() // 4)[:-1]
            split = lambda values: [part.tobytes() for part in np.split(values[place], ends)] if len(rows) else []
            answers.append(rows.select(["slice", "bucket", "is_pair"])
                           .append_column("levels", pa.array(split(model.levels(keys)), pa.binary()))
                           .append_column("counts", pa.nulls(len(rows), pa.binary()) if is_pair else pa.array(split(counts), pa.binary())))
        table = pa.concat_tables(answers)
        for name, value in (("tokens", known[0][1].sum()), ("words", len(known[0][0]))):
            table = table.append_column(name, pa.array(np.full(len(table), value, np.int64)))
        return table

    asked = slices.mapInArrow(ask, "slice string, bucket int, is_pair boolean, keys binary, counts binary")
    return stored(asked.groupBy("bucket").applyInArrow(
        answer, "slice string, bucket int, is_pair boolean, levels binary, counts binary, tokens long, words long"))


def score_in_place(docs: DataFrame) -> DataFrame:
    """``score_texts`` for any number of texts: no task holds more than a slice of them or a part of the filter."""
    buckets, slices = bucket_count(docs.sparkSession), stored_slices(docs)
    answers = levels_and_counts(slices)
    n, types = (value or 0 for value in answers.select("bucket", "tokens", "words").distinct().agg(F.sum("tokens"), F.sum("words")).first())
    below = n + 0.5 * (types + 1)

    def in_order(keys: np.ndarray, answers: pa.ChunkedArray, dtype) -> np.ndarray:
        values = np.zeros(len(keys), dtype)
        values[np.argsort(bucket_of(keys, buckets), kind="stable")] = unpack(answers, dtype)
        return values

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        part, answers = read_slice(texts["texts"][0]), answers.sort_by("bucket")
        of_words, of_pairs = (answers.filter(pc.equal(answers["is_pair"], is_pair)) for is_pair in (False, True))
        stream, first = token_stream(part["text"])
        words, token = np.unique(stream, return_inverse=True)
        exact = in_order(words, of_words["counts"], np.int64)
        guess = np.where(words == END, exact, estimates(in_order(words, of_words["levels"], np.uint8)))
        inner = np.delete(np.arange(len(stream)), first[:-1])
        pairs, place = np.unique(pair_keys(stream)[inner], return_inverse=True)
        pair_level = np.zeros(len(stream), np.uint8)
        pair_level[inner] = in_order(pairs, of_pairs["levels"], np.uint8)[place]
        in_text = lambda values: np.add.reduceat(values, first[:-1])
        return pa.table({
            "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": np.diff(first), "n_known": in_text((exact > 0)[token].astype(np.int64)),
            "train_tokens": np.full(len(part), n), "base_score": in_text(np.log10((exact + 0.5) / below)[token]),
            "score": in_text(token_scores(first, token, guess, pair_level, below))})

    return slices.groupBy("slice").cogroup(answers.drop("tokens", "words").groupBy("slice")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def frequent_words(entries: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and counts of all words from some count on, at most ``most`` of them; and that count."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in (v.as_py() for batch in batches for v in batch["word_counts"]):
            doublings, words = np.unique(np.log2(np.frombuffer(counts, np.int64)).astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"doublings": doublings, "words": words})

    above, least = 0, 1
    by_size = entries.mapInArrow(sizes, "doublings int, words long").groupBy("doublings").agg(F.sum("words").alias("words"))
    for row in by_size.orderBy(F.desc("doublings")).collect():
        above += row["words"]
        if above > most:
            least = 2 ** (row["doublings"] + 1)
            break

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, counts = np.frombuffer(row["word_keys"], np.uint64), np.frombuffer(row["word_counts"], np.int64)
            yield pa.RecordBatch.from_pydict({"keys": [keys[counts >= least].tobytes()], "counts": [counts[counts >= least].tobytes()]})

    rows = entries.mapInArrow(frequent, "keys binary, counts binary").collect()
    keys, counts = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (("keys", np.uint64), ("counts", np.int64)))
    order = np.argsort(keys)
    return keys[order], counts[order], least


def word_rows(entries: DataFrame, below: int) -> DataFrame:
    """A row for each word whose count is under ``below``: ``word`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, counts = np.frombuffer(row["word_keys"], np.int64), np.frombuffer(row["word_counts"], np.int64)
            yield pa.RecordBatch.from_pydict({"word": keys[counts < below], "n": counts[counts < below]})

    return entries.mapInArrow(run, "word long, n long")


def score_texts(docs: DataFrame, in_training: Column, *, filter_megabytes: int = 128, frequent: int = 400_000) -> DataFrame:
    """Score the ``text`` of each document under word counts and a smoothed word-pair model.

    The counts come from the documents for which ``in_training`` is true.
    Returns, for each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``
    (words and the end of the text), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under exact, additively
    smoothed word counts) and ``score`` (log10 probability under the pair
    model). The filter is seldom larger than the texts: it goes to every worker if they
    take up to ``filter_megabytes``, and the scores do not depend on it. A null text counts as empty: its only token is the end. Repeated
    rows each get their row. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(~in_training, F.lit(False)).alias("held_out"))
    if (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > filter_megabytes << 20:
        return score_in_place(docs)
    entries = checkpointed(count_entries(docs.where(~F.col("held_out"))))
    n, types = (value or 0 for value in entries.agg(F.sum("tokens"), F.sum("words")).first())
    below = n + 0.5 * (types + 1)
    keys, counts, least = frequent_words(entries, frequent)
    known = spark.sparkContext.broadcast((keys, counts, whole_filter(entries)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, model = known.value
        for batch in batches:
            for part in text_slices(batch):
                yield score_slice(part, keys, counts, model)

    def score_slice(part: pa.RecordBatch, keys, counts, model) -> pa.RecordBatch:
        stream, first = token_stream(part["text"])
        words, token = np.unique(stream, return_inverse=True)
        at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
        is_frequent = keys[at] == words if len(keys) else np.zeros(len(words), bool)
        exact = np.where(is_frequent, counts[at] if len(keys) else 0, 0)
        guess = np.where(words == END, exact, estimates(model.levels(words)))
        score = token_scores(first, token, guess, model.levels(pair_keys(stream)), below)
        base = np.where(is_frequent, np.log10((exact + 0.5) / below), 0.0)[token]
        place = np.arange(len(stream)) - np.repeat(first[:-1], np.diff(first))
        mark = np.add.reduceat(mix(stream + place.astype(np.uint64)), first[:-1]).astype(np.int64)
        rare = np.flatnonzero(~is_frequent[token])
        owner = np.searchsorted(first, rare, "right") - 1
        rows = len(part)
        empty = lambda dtype: np.zeros(len(rare), dtype)
        ids = part["doc_id"].take(pa.array(np.concatenate([np.arange(rows), owner])))
        return pa.RecordBatch.from_pydict({
            "doc_id": ids, "mark": np.concatenate([mark, mark[owner]]),
            "held_out": pa.array(np.concatenate([np.asarray(part["held_out"].to_pylist(), bool), empty(bool)])),
            "is_text": np.concatenate([np.ones(rows, bool), empty(bool)]),
            "n_tokens": np.concatenate([np.diff(first), empty(np.int64)]),
            "frequent": np.concatenate([np.add.reduceat(is_frequent[token].astype(np.int64), first[:-1]), empty(np.int64)]),
            "base": np.concatenate([np.add.reduceat(base, first[:-1]), empty(float)]),
            "score": np.concatenate([np.add.reduceat(score, first[:-1]), empty(float)]),
            # A text's own row has no word to look up; its mark spreads such rows over the partitions.
            "word": np.concatenate([mark, stream[rare].view(np.int64)])})

    columns = "doc_id long, mark long, held_out boolean, is_text boolean, n_tokens long, frequent long, base double, score double, word long"
    parts = docs.mapInArrow(run, columns)
    is_text = F.col("is_text")
    rare_base = F.when(~is_text, F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(below))).otherwise(0.0)
    # Copies of a text under one id are summed together, so the sums are shared out again.
    copies = F.sum(is_text.cast("long"))
    return (parts.join(word_rows(entries, least), "word", "left")
            .groupBy("doc_id", "mark")
            .agg(copies.alias("copies"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                 (F.sum("frequent") + F.sum((~is_text & F.col("n").isNotNull()).cast("long"))).alias("known"),
                 F.sum(F.col("base") + rare_base).alias("base"), F.sum("score").alias("score"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "held_out", "n_tokens", F.expr("known div copies").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("base") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score")))
