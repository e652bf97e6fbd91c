"""Toxicity scores from a logistic model that keeps scores even between groups of people.

The model sees which words and word beginnings a text holds. Besides fitting the
labels, training swaps the group that a text names (say "women" for "men") and
penalises every change of the score, so that naming a group is not a reason to
call a text toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.packs import checkpointed

#: Terms that name groups of people; each set's terms replace one another.
GROUP_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "refugees", "foreigners", "locals"), ("old", "young"), ("disabled", "able"),
)
SWAPS = {term: terms[(i + 1) % len(terms)] for terms in GROUP_TERMS for i, term in enumerate(terms)}
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6, 7)


def features_of(words: set[str]) -> set[str]:
    found = set(words)
    for n in BEGINNINGS:
        found.update([w[:n] + "-" for w in words if len(w) > n])
    return found


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    #: Labelled documents that it learnt from.
    examples: int

    def __post_init__(self):
        self.stems = {f[: BEGINNINGS[0]] for f in self.weights if f.endswith("-")}

    def score(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        found = words & self.weights.keys()
        stem = BEGINNINGS[0]
        found |= {f for w in words if w[:stem] in self.stems for n in BEGINNINGS if len(w) > n and (f := w[:n] + "-") in self.weights}
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(map(self.weights.__getitem__, sorted(found))), -40, 40))))


def fit(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, size: int, *, evenness: float = 10.0,
        decay: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of feature numbers, with a squared penalty on score changes under swaps."""
    n = max(len(rows), 1)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    changed = [i for i, (a, b) in enumerate(zip(rows, swapped)) if not np.array_equal(a, b)]
    diff = np.zeros((len(changed), size), np.float32)
    for k, i in enumerate(changed):
        diff[k, rows[i]] += 1
        diff[k, swapped[i]] -= 1
    weights, bias = np.zeros(size), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[column], len(rows)) + bias, -40, 40)))
        error = (score - labels) / n
        slope = np.bincount(column, error[owner], size) + decay * weights / n * 10
        if len(changed):
            slope += evenness * (diff.T @ (diff @ weights)) / len(changed)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 15_000, most_features: int = 2_000) -> ToxicityModel:
    """Learn from documents whose ``doc_id`` has a ``toxic`` label (0 or 1).

    At most about ``sample_rows`` labelled documents are used, chosen by a hash
    of their id, so training has the same size for any corpus. Labels that are
    null count as missing, and a document labelled both ways as toxic. Without
    any labelled document every score is 0.5. The model has weights for the
    ``most_features`` words and word beginnings at most whose share of toxic documents
    in the sample differs most surely from the average.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(labels.count(), 1))
    # The sample's size is bounded by sample_rows, so its ids can go to every worker.
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))

    def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                found = features_of(set(WORD.findall((text or "").lower())))
                counts.update(found)
                if label:
                    toxic.update(found)
            yield pd.DataFrame({"feature": list(counts), "n": list(counts.values()), "bad": [toxic[f] for f in counts]})

    total, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share_bad = bad / max(total, 1)
    counts = sample.mapInPandas(count_features, "feature string, n long, bad long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    surprise = F.abs(F.col("bad") - F.col("n") * share_bad) / F.sqrt(F.col("n") * (share_bad * (1 - share_bad) + 1e-9))
    telling = counts.where("n >= 3").withColumn("surprise", surprise).where("surprise > 3").orderBy(F.desc("surprise"), "feature").limit(most_features)
    names = [row["feature"] for row in telling.select("feature").collect()]
    names = sorted({*names, *SWAPS})
    number = {name: i for i, name in enumerate(names)}

    def find_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                numbers = [sorted(number[f] for f in features_of(w) & number.keys()) for w in (words, {SWAPS.get(w, w) for w in words})]
                rows.append((*numbers, label))
            yield pd.DataFrame(rows, columns=["own", "swapped", "toxic"])

    rows = sample.mapInPandas(find_features, "own array<int>, swapped array<int>, toxic int").toPandas()
    as_arrays = lambda column: [np.asarray(r, np.int64) for r in column]
    weights, bias = fit(as_arrays(rows["own"]), as_arrays(rows["swapped"]), rows["toxic"].to_numpy(float), len(names))
    return ToxicityModel({name: float(w) for name, w in zip(names, weights) if w}, bias, total)


def score(texts: Column, model: ToxicityModel) -> Column:
    """The model's probability that each text is toxic; a null text counts as empty."""
    def run(batch: pd.Series) -> pd.Series:
        return batch.map(model.score, na_action=None).astype(float)

    return F.pandas_udf(run, "double")(texts)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score stays below ``threshold``; their columns stay as they are.

    Without any labelled document nothing is known to be toxic, and all are kept.
    """
    model = train(docs, labels)
    return docs.where(score(F.col("text"), model) < threshold) if model.examples else docs
