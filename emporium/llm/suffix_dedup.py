"""Removal of passages that already occur earlier in the corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier. Comparing every such string with all others would move a hash for each
byte of text, so the work is done in three steps:

1. Each string is led by its anchor, the substring of ANCHOR bytes with the
   least hash. Neighbouring strings mostly share their anchor, so a text falls
   into a few stretches, each with its anchor's hash and a digest. Equal strings
   have equal anchors, so only stretches with the same anchor can share strings.
   Equal stretches are settled at once: all but the first go.
2. Where stretches share an anchor but differ, a suffix sort of their strings
   settles what repeats within a group of documents. Suffixes are compared by
   prefix hashes: a binary search finds how far two of them agree, and the next
   byte decides. Suffixes that agree in ``length`` bytes are verified byte by byte.
3. What is left, one string of each kind and group, is compared across groups.

Each step first settles repeats within a group of documents and sends on only
one of each, so a passage that millions of documents share costs each group one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.packs import bucket_count, pack, unpack
from emporium.llm.text_arrays import PIECE, PrefixHashes, mix, utf8

ANCHOR = 32
LEAST_ID = np.iinfo(np.int64).min


def sorted_documents(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a group in order of id (null first), then text; their bytes, offsets and ids."""
    table = table.select(["doc_id", "text"]).combine_chunks()
    table = table.take(pa.compute.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))
    data, offsets = utf8(table["text"].combine_chunks())
    return table, data, offsets, pa.compute.fill_null(table["doc_id"], LEAST_ID).to_numpy()


class Stretches:
    """Runs of neighbouring strings with the same anchor: where each begins, its strings, anchor and digest."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        parts = [self._piece(data, offsets, at, length) for at in range(0, max(len(data), 1), PIECE)]
        self.start, self.count, self.anchor, self.digest = map(np.concatenate, zip(*parts))

    @staticmethod
    def _piece(data: np.ndarray, offsets: np.ndarray, at: int, length: int):
        part = data[at : at + PIECE + length - 1]
        count, window = len(part) - length + 1, length - ANCHOR + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        hashes = PrefixHashes(part)
        grams = hashes.all_of_length(ANCHOR)
        # The low bits hold the place, so that the leftmost of equal hashes is the least.
        least = (grams & ~np.uint64((1 << 21) - 1)) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while span * 2 <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = window - span
        least = np.minimum(least[: len(least) - rest], least[rest:])
        place = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        # Strings that reach into the next text are none.
        borders = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(part), "left")] - at
        crossing = np.zeros(count + 1, np.int64)
        np.add.at(crossing, np.maximum(borders - length + 1, 0), 1)
        np.add.at(crossing, np.minimum(borders, count), -1)
        place[crossing[:-1].cumsum() > 0] = -1
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        ends = np.append(starts[1:], count)
        whole = place[starts] >= 0
        starts, ends = starts[whole], ends[whole]
        anchors = place[starts]
        shape = ((anchors - starts) * (length + 1) + ends - starts).astype(np.uint64)
        return starts + at, ends - starts, grams[anchors], mix(hashes.of(starts, ends - 1 + length) + shape)

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Masks over the stretches: repeats of an earlier equal one; first ones of several kinds with one anchor; all other first ones."""
        return settle(self.anchor, self.digest, np.arange(len(self.anchor)))


def settle(anchor: np.ndarray, digest: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((place, digest, anchor))
    a, d = anchor[order], digest[order]
    new_anchor = np.append(True, a[1:] != a[:-1])[: len(a)]
    new_kind = new_anchor | np.append(True, d[1:] != d[:-1])[: len(a)]
    kinds = np.add.reduceat(new_kind.astype(np.int64), np.flatnonzero(new_anchor)) if len(a) else np.zeros(0, np.int64)
    several = (kinds > 1)[np.cumsum(new_anchor) - 1]
    repeats, open_, single = (np.zeros(len(a), bool) for _ in range(3))
    repeats[order], open_[order], single[order] = ~new_kind, new_kind & several, new_kind & ~several
    return repeats, open_, single


class Suffixes:
    """Order of suffixes of a byte array by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.hashes = data, length, PrefixHashes(data)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.heads = np.zeros(len(data), np.uint64)
        for i in range(8):
            self.heads = (self.heads << np.uint64(8)) | padded[i : i + len(data)]

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """In how many of their first bytes each pair of suffixes agrees: binary search over prefix hashes."""
        low, high = np.zeros(len(x), np.int64), np.full(len(x), self.length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(x, x + middle) == self.hashes.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def compare(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for each pair; the first eight bytes decide most of them."""
        result = (self.heads[x] > self.heads[y]).astype(np.int64) - (self.heads[x] < self.heads[y])
        tied = np.flatnonzero(result == 0)
        if len(tied):
            x, y = x[tied], y[tied]
            common = self.common(x, y)
            at = np.minimum(common, self.length - 1)
            result[tied] = np.where(common == self.length, 0, np.sign(self.data[x + at].astype(np.int64) - self.data[y + at]))
        return result

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Merge sort after a first order by 16 bytes; equal suffixes keep their order.

        At each width, all neighbouring runs that are not yet in order are merged together.
        """
        order = starts[np.lexsort((self.heads[starts + 8], self.heads[starts]))]
        n, width = len(starts), 1
        while width < n:
            borders = np.arange(width, n, 2 * width)
            borders = borders[self.compare(order[borders - 1], order[borders]) > 0]
            index = spread(borders - width, np.minimum(n - borders, width) + width)
            run, item = index // width, order[index]
            is_left = run % 2 == 0
            first = np.where(is_left, run + 1, run - 1) * width
            low, high = first.copy(), np.minimum(first + width, n)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                other = self.compare(order[middle], item[open_])
                before = (other < 0) | ((other == 0) & ~is_left[open_])
                low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
            order[(run - run % 2) * width + index - run * width + low - first] = item
            width *= 2
        return order

    def repeats(self, starts: np.ndarray) -> np.ndarray:
        """For each suffix, in the order given: does an earlier one agree with it in all of ``length`` bytes?"""
        order = self.sort(np.sort(starts))
        x, y = order[:-1], order[1:]
        same = self.common(x, y) == self.length
        for at in range(0, len(x), PIECE // self.length):  # equal hashes may still be a collision
            part = slice(at, at + PIECE // self.length)
            pairs = np.flatnonzero(same[part]) + at
            reach = np.arange(self.length)
            same[pairs] = (self.data[x[pairs, None] + reach] == self.data[y[pairs, None] + reach]).all(axis=1)
        return np.isin(starts, y[same])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove from each ``text`` every byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier means a smaller ``doc_id`` (null comes first; rows of one id are
    ordered by text) or an earlier place in the same text. Strings are judged on
    the texts as given, as UTF-8 bytes, and never reach over two texts. Returns a row for each row of
    ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the bytes left. A null text counts as empty, and a text shorter than ``length`` stays whole.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    buckets = bucket_count(docs.sparkSession)
    by_home = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("home")).groupBy("home")

    def send_stretches(table: pa.Table) -> pa.Table:
        home = table["home"][0].as_py()
        _, data, offsets, ids = sorted_documents(table)
        found = Stretches(data, offsets, length)
        _, open_, single = found.settle()
        # Anchors with several kinds here send one row without a place: it tells the other groups.
        _, first = np.unique(found.anchor[open_], return_index=True)
        chosen = np.concatenate([np.flatnonzero(single), np.flatnonzero(open_)[first]])
        place = np.concatenate([np.flatnonzero(single), np.full(len(first), -1)])
        owner = np.searchsorted(offsets, found.start[chosen], "right") - 1
        packed = pack(found.anchor[chosen], buckets, anchor=found.anchor[chosen], digest=found.digest[chosen],
                      doc_id=ids[owner], place=place.astype(np.int32))
        return pa.Table.from_batches([packed.add_column(1, "home", pa.array([home] * len(packed), pa.int32()))])

    def answer_stretches(table: pa.Table) -> pa.Table:
        anchor, digest, ids, place = (unpack(table[c], t) for c, t in (
            ("anchor", np.uint64), ("digest", np.uint64), ("doc_id", np.int64), ("place", np.int32)))
        home = np.repeat(table["home"].to_numpy(), [len(v.as_py()) // 8 for v in table["anchor"]])
        order = np.lexsort((place, ids))
        anchor, digest, place, home = anchor[order], digest[order], place[order], home[order]
        told = place < 0
        repeats, open_, single = settle(anchor[~told], digest[~told], np.arange((~told).sum()))
        open_ |= single & np.isin(anchor[~told], anchor[told])
        return answers(home[~told], place[~told], repeats, open_)

    def answers(home: np.ndarray, place: np.ndarray, repeats: np.ndarray, open_: np.ndarray) -> pa.Table:
        rows = {"home": [], "repeats": [], "open": []}
        order = np.argsort(home, kind="stable")
        order = order[(repeats | open_)[order]]
        starts = np.flatnonzero(np.diff(home[order], prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(order))):
            own = order[a:b]
            rows["home"].append(home[own[0]])
            rows["repeats"].append(place[own[repeats[own]]].tobytes())
            rows["open"].append(place[own[open_[own]]].tobytes())
        return pa.table({"home": pa.array(rows["home"], pa.int32()), "repeats": pa.array(rows["repeats"], pa.binary()),
                         "open": pa.array(rows["open"], pa.binary())})

    def send_strings(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table):
            return STRINGS.empty_table()
        home = table["home"][0].as_py()
        _, data, offsets, ids = sorted_documents(table)
        found = Stretches(data, offsets, length)
        repeats, open_, _ = found.settle()
        repeats[unpack(answer["repeats"], np.int32)] = True
        open_[unpack(answer["open"], np.int32)] = True
        strings = spread(found.start[open_], found.count[open_])
        # The suffix sort runs over the open stretches alone, laid end to end.
        size = found.count[open_] + length - 1
        text, shift = data[spread(found.start[open_], size)], np.repeat(found.start[open_] - (np.cumsum(size) - size), found.count[open_])
        again = Suffixes(text, length).repeats(strings - shift) if len(strings) else np.zeros(0, bool)
        gone = np.concatenate([spread(found.start[repeats], found.count[repeats]), strings[again]])
        strings, shift = strings[~again], shift[~again]
        keys = PrefixHashes(text).of(strings - shift, strings - shift + length) if len(strings) else np.zeros(0, np.uint64)
        owner = np.searchsorted(offsets, strings, "right") - 1
        packed = pack(keys, buckets, string=keys, doc_id=ids[owner], place=strings)
        packed = packed.add_column(1, "home", pa.array([home] * len(packed), pa.int32()))
        # What is settled travels along, as runs of string starts.
        gone = np.sort(gone)
        starts = np.flatnonzero(np.append(True, np.diff(gone) != 1))[: len(gone)]
        runs = np.stack([gone[starts], np.diff(np.append(starts, len(gone)))])
        own = pa.table({"bucket": [home], "home": [home], "string": [b""], "doc_id": [b""], "place": [b""], "runs": [runs.tobytes()]}, STRINGS)
        return pa.concat_tables([pa.Table.from_batches([packed.append_column("runs", pa.nulls(len(packed), pa.binary()))]), own])

    def answer_strings(table: pa.Table) -> pa.Table:
        keys, ids, place = (unpack(table[c], t) for c, t in (("string", np.uint64), ("doc_id", np.int64), ("place", np.int64)))
        home = np.repeat(table["home"].to_numpy(), [len(v.as_py()) // 8 for v in table["string"]])
        order = np.lexsort((place, ids, keys))
        repeats = np.zeros(len(keys), bool)
        repeats[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        found = answers(home, place, repeats, np.zeros(len(keys), bool)).drop(["open"])
        settled = table.filter(pa.compute.is_valid(table["runs"])).select(["home", "runs"])
        return pa.concat_tables([found.append_column("runs", pa.nulls(len(found), pa.binary())),
                                 settled.add_column(1, "repeats", pa.array([b""] * len(settled), pa.binary()))])

    def cut(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table):
            return CUT.empty_table()
        table, data, offsets, _ = sorted_documents(table)
        gone = np.zeros(len(data) + 1, np.int64)
        gone[unpack(answer["repeats"], np.int64)] = 1
        for runs in answer["runs"]:
            if runs.is_valid:
                start, count = np.frombuffer(runs.as_py(), np.int64).reshape(2, -1)
                gone[spread(start, count)] = 1
        started = np.cumsum(gone[:-1])
        covered = started.copy()
        covered[length:] -= started[:-length]
        covered = covered > 0
        first = covered.copy()
        first[1:] &= ~covered[:-1]
        first[offsets[:-1][offsets[:-1] < len(data)]] = covered[offsets[:-1][offsets[:-1] < len(data)]]
        removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (covered, first))
        kept, at = data[~covered], offsets - removed
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans),
                         "kept": [kept[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]}, CUT)

    sent = by_home.applyInArrow(send_stretches, "bucket int, home int, anchor binary, digest binary, doc_id binary, place binary")
    told = sent.groupBy("bucket").applyInArrow(answer_stretches, "home int, repeats binary, open binary")
    strings = by_home.cogroup(told.groupBy("home")).applyInArrow(
        send_strings, "bucket int, home int, string binary, doc_id binary, place binary, runs binary")
    settled = strings.groupBy("bucket").applyInArrow(answer_strings, "home int, repeats binary, runs binary")
    return by_home.cogroup(settled.groupBy("home")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


STRINGS = pa.schema([("bucket", pa.int32()), ("home", pa.int32()), ("string", pa.binary()), ("doc_id", pa.binary()),
                     ("place", pa.binary()), ("runs", pa.binary())])
CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the runs that begin at ``starts`` and hold ``counts`` numbers."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)

