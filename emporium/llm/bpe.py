"""Byte-pair encoding of whole texts with a word-level tokenizer file.

Each distinct word is encoded once per worker in three steps. A greedy pass
proposes the longest known token at each place. A vectorised check then tests
every adjacent pair of proposed tokens: a pair is compatible when merging its
joined text in rank order ends in exactly these two tokens. Words whose pairs
all pass are done; only the others are merged step by step.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Words kept encoded per worker before the store starts anew.
MAX_CACHED_WORDS = 300_000
#: Texts whose new words are learnt together.
TEXTS_AT_ONCE = 256


def byte_alphabet() -> dict[int, str]:
    """Byte-level alphabets show printable Latin-1 bytes as themselves, the rest as U+0100 onwards."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """Encoder for a tokenizer file with NFC, lower-casing, word splitting and word-end BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = str.maketrans(byte_alphabet())
        self._pair_tables(merges)
        # A token that merging its own text does not give can never be part of a result.
        self.usable = {t: i for t, i in self.vocab.items() if self.merge(self.symbols(t)) == [t]}
        self.longest = max(map(len, self.usable), default=1)
        self.encoded: dict[str, bytes] = {}
        self.shown: dict[str, str] = {}

    def __getstate__(self):
        return self.__dict__ | {"encoded": {}, "shown": {}}

    def _pair_tables(self, merges: list[tuple[str, str]]) -> None:
        """Arrays by token id: the rank of the merge that makes it, its two parts, and all mergeable pairs."""
        size = max(self.tokens, default=0) + 1
        self.made_at, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        codes = np.empty(len(merges), np.int64)
        for rank, (a, b) in enumerate(merges):
            token, x, y = self.vocab[a + b], self.vocab[a], self.vocab[b]
            codes[rank] = x * size + y
            if self.made_at[token] < 0:
                self.made_at[token], self.left[token], self.right[token] = rank, x, y
        self.pair_order = np.argsort(codes)
        self.pair_codes = codes[self.pair_order]

    @staticmethod
    def symbols(word: str) -> list[str]:
        """The single letters of a word; a word end belongs to the last one."""
        if word.endswith(WORD_END) and len(word) > len(WORD_END):
            stem = word[: -len(WORD_END)]
            return [*stem[:-1], stem[-1] + WORD_END]
        return [*word]

    def merge(self, parts: list[str]) -> list[str]:
        """Exact encoding: join the pair of lowest rank, leftmost first, until none is left."""
        size, rank_of = len(parts), self.ranks.get
        parts = [*parts, None]
        before, after = list(range(-1, size)), list(range(1, size + 2))
        waiting = [(rank, at) for at, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, at = heappop(waiting)
            other = after[at]
            if parts[at] is None or rank_of((parts[at], parts[other])) != rank:
                continue  # an earlier merge took one of the two
            parts[at] += parts[other]
            parts[other] = None
            after[at] = following = after[other]
            before[following] = at
            for left, right in ((before[at], at), (at, following)):
                if left >= 0 and (rank := rank_of((parts[left], parts[right]))) is not None:
                    heappush(waiting, (rank, left))
        return [part for part in parts if part is not None]

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; ``word`` carries its word end."""
        found, at, end, last = [], 0, len(word), len(word) - len(WORD_END) - 1
        while at < end:
            token = self.usable.get(word[at:]) if end - at <= self.longest else None
            if token is not None:
                found.append(token)
                break
            for to in range(min(last, at + self.longest), at, -1):
                token = self.usable.get(word[at:to])
                if token is not None:
                    break
            else:  # only the last letter is left, and every single letter is known
                raise ValueError(f"no token for {word[at:]!r}")
            found.append(token)
            at = to
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of token ids: does the encoding of their joined text keep the border between them?

        Both tokens are taken apart again, latest merge first. At each stage the
        two parts beside the border would have merged if their own merge comes
        before the one that absorbed either part; at equal rank the left one wins.
        """
        size, never = len(self.made_at), len(self.ranks)
        a, b = a.copy(), b.copy()
        above_a, above_b = np.full(len(a), never), np.full(len(b), never)
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            code = x * size + y
            at = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
            rank = np.where(self.pair_codes[at] == code, self.pair_order[at], never)
            crossed = (rank < above_a[open_]) & (rank <= above_b[open_]) & (rank < never)
            fine[open_[crossed]] = False
            made_x, made_y = self.made_at[x], self.made_at[y]
            undo_a = made_x > made_y
            go_on = ~crossed & ((made_x >= 0) | (made_y >= 0))
            i, j = open_[go_on & undo_a], open_[go_on & ~undo_a]
            above_a[i], a[i] = self.made_at[a[i]], self.right[a[i]]
            above_b[j], b[j] = self.made_at[b[j]], self.left[b[j]]
            open_ = open_[go_on]
        return fine

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that the store lacks."""
        words = [w for w in words if w not in self.encoded]
        if not words:
            return
        spelled = [w.encode("utf-8", "replace").decode("latin-1").translate(self.letters) + WORD_END for w in words]
        proposed = [self.propose(w) for w in spelled]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * len(self.made_at) + flat[inner + 1], return_inverse=True)
        fine = self.compatible(pairs // len(self.made_at), pairs % len(self.made_at))[which]
        failed = set(owner[inner[~fine]].tolist())
        for i, (word, ids) in enumerate(zip(words, proposed)):
            if i in failed:
                ids = [self.vocab[t] for t in self.merge(self.symbols(spelled[i]))]
            self.encoded[word] = np.array(ids, "<u4").tobytes()
            self.shown[word] = " ".join(self.tokens[t] for t in ids)

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded on their own; special tokens stand for themselves."""
        if self.cut and "<|" in text:
            parts = self.cut.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words_of_plain(part))]
        return self.words_of_plain(text)

    def words_of_plain(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pieces.findall(text.lower())

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[tuple[bytes, str]]:
        """Token ids (little-endian unsigned 32-bit) and decoded text of each text; null counts as empty."""
        split = [self.words(text or "") for text in texts]
        if len(self.encoded) > MAX_CACHED_WORDS:
            self.encoded, self.shown = {}, {}
        for token, i in self.special.items():
            self.encoded[token], self.shown[token] = np.array([i], "<u4").tobytes(), token
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.encoded.__getitem__, words)), " ".join(map(self.shown.__getitem__, words))


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` to documents with a ``text``.

    ``definition`` is the content of the tokenizer file. Null and empty texts
    have no ids and an empty decoded text. Columns of the same names are
    replaced; repeated rows are encoded alike.
    """
    coder = docs.sparkSession.sparkContext.broadcast(WordBpe(definition))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [coder.value.encode_texts(texts[at : at + TEXTS_AT_ONCE]) for at in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.DataFrame([row for part in parts for row in part], columns=["ids", "decoded"])

    encoded = F.pandas_udf(run, "ids binary, decoded string")
    kept = [c for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    return (docs.withColumn("_bpe", encoded(F.col("text")))
            .select(*[f"`{c}`" for c in kept], F.col("_bpe.ids").alias("token_ids"), F.col("_bpe.decoded").alias("decoded")))
