"""Fingerprint groups, embedding whitening and the filter audit against plain versions; all rows are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emporium.llm import simhash
from emporium.llm.filter_audit import audit_filters
from emporium.llm.whitening import whiten

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def near_copies():
    rng = random.Random(5)
    base = [f"word{i}" for i in range(400)]
    rows = [(None, " ".join(base)), (1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "É one two"), (6, "É one two")]
    for i in range(10, 130):
        text = list(base)
        for _ in range(i % 6):
            text[rng.randrange(400)] = f"other{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    return rows + [(i, " ".join(rng.choices(base, k=30))) for i in range(200, 260)]


@pytest.mark.parametrize("crowd", [1 << 17, 60])
def test_fingerprint_groups_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    monkeypatch.setattr(simhash, "FOLLOWED", 64)
    rows, codes = near_copies(), []
    for _, text in rows:
        words = words_of((text or "").translate({i: i + 32 for i in range(65, 91)}))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, f"{code:016x}", least[g]) for (i, _), code, g in zip(rows, codes, group))
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, fingerprint string")
    assert Counter(map(tuple, simhash.group_by_fingerprint(docs).collect())) == expected
    assert len(set(group)) < len(set(codes)) < len(rows)


def test_long_and_missing_texts_have_a_fingerprint(spark):
    assert simhash.fingerprint(b"a b c " * 100_000, 3) == simhash.fingerprint(b"a b c a b c a", 3)
    assert simhash.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_joins_a_dense_group_without_listing_its_pairs():
    codes = np.arange(1 << 12, dtype=np.uint64)  # all within twelve bits, and so all joined
    a, b = simhash.GrayIndex(codes, np.zeros(len(codes), np.int64)).links(3)
    assert len(a) == len(codes) - 1 and (np.bitwise_count(a ^ b) <= 12).all()


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    vectors[50:150] = vectors[0]  # many copies of one
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (1004, []), (1005, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(None, vectors[7].tolist())], "vec_id long, embedding array<float>")
    table = table.withColumn("x", F.lit(1)).withColumn("weight", F.lit("clash"))
    x = np.floor(1024 * np.vstack([vectors, vectors[7:8]]).astype(float)).astype(np.int64) + 100_000
    for count_copies in (True, False):
        fitted = x if count_copies else np.unique(x, axis=0)
        n, sums = len(fitted), fitted.sum(axis=0)
        variance, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
        expected = np.abs((x - sums / n) @ directions[:, ::-1][:, :8] / np.sqrt(variance[::-1][:8]))
        got = whiten(table, count_copies=count_copies).toPandas()
        assert len(got) == 8 * len(x) and set(got.n) == {n}
        assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
        for row in got.itertuples():
            i = 300 if np.isnan(row.vec_id) else int(row.vec_id)
            assert row.deviation == ((n * x[i] - sums) ** 2).sum()
            assert abs(abs(row.whitened) - expected[i, row.component - 1]) < 1e-6
            assert abs(row.explained - variance[-row.component] / variance.sum()) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whiten(table).count() == whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(line).collect()} == {1}


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(9)
    prose = " ".join(f"w{i}" for i in range(230))
    texts = [None, "", prose, prose, prose + " $", prose.upper(), "w " * 250, "A&B", prose + " É" * 30]
    rows = [(i, rng.choice(texts), rng.choice(["en", None, "", "de"])) for i in range(60)] + [(5, prose, "en"), (5, prose, "en"), (None, prose, "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 60, 2)] + [(4, 1, 1)]
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in range(2))

    def fails(doc_id, text):
        text = text or ""
        words = words_of(text)
        capitals = sum("A" <= c <= "Z" for c in text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 3 * len(text), "D": bool(set("#$%&*|") & set(text)), "E": copy}

    expected = {}
    for part in ("en", "de", ""):
        docs = [(i, fails(i, t)) for i, t, lang in rows if (lang or "") == part]
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                removed_by[name] += len(gone)
                expected[part, order, step] = [len(left), len(gone), sum(f[name] for _, f in docs) - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in docs),
                                               sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, good boolean")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_filters(docs, labels).collect()} == expected
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_audit_takes_other_filters(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "b", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, labels, "source", {"S": F.col("text") == "b"}).collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed) for r in got} == {("SE", 1): (2, 1), ("SE", 2): (1, 1), ("ES", 1): (2, 1), ("ES", 2): (1, 1)}
    with pytest.raises(ValueError):
        audit_filters(docs, labels, "source", {c: F.lit(False) for c in "ABCDFGH"})
