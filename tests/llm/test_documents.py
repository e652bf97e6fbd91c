"""Document operators against plain versions on small rows; all texts are made up for the tests."""

import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm import bpe, decontamination, jaccard_join, jobs, language_model, personal_data, suffix_dedup, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("word30", "other")), (3, BASE.replace("word30", "other")), (4, None), (5, ""), (6, " \n "),
    (7, "Two words"), (8, "two WORDS"), (None, BASE + " end"), (9, "ab" * 400), (10, "é" * 150 + BASE[:130]), (11, BASE[200:330] + " tail"),
    (12, " ".join(f"w{i * 7919 % 1000}" for i in range(3000))),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, score string")


def lower(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_repeated_passages_are_removed_once(docs):
    seen, expected = set(), []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in suffix_dedup.remove_repeats(docs).collect()]
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("family_size", [2000, 2])
def test_near_copies_share_a_component(docs, monkeypatch, family_size):
    monkeypatch.setattr(jaccard_join, "FAMILY_SIZE", family_size)
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := lower(t)) else set() for _, t in TEXTS]
    group = list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(TEXTS, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, len(s), least[g] if s else i) for (i, _), s, g in zip(TEXTS, sets, group))
    assert Counter(map(tuple, jaccard_join.link_documents(docs).collect())) == expected


def test_members_unlike_all_others_are_not_compared_with_each(monkeypatch):
    rng = np.random.default_rng(1)
    base, sets = rng.integers(0, 1 << 40, 400, dtype=np.uint64), []
    for changed in rng.integers(0, 140, 300):  # near copies, and some that changed too much
        at = rng.permutation(400)
        sets.append(np.concatenate([rng.integers(0, 1 << 40, changed, dtype=np.uint64), base[at[changed:]]]))
    family = jaccard_join.Family(np.arange(300), np.full(300, 8), [jaccard_join.low_bytes(s).tobytes() for s in sets], 75)
    compared, contains = [], jaccard_join.contains
    monkeypatch.setattr(jaccard_join, "contains", lambda known, values: compared.append(len(values)) or contains(known, values))
    group = list(range(300))
    for a, b in family.links():
        group = [group[b] if g == group[a] else g for g in group]
    found, group = group, list(range(300))
    known = [set(s.tolist()) for s in sets]
    for i, a in enumerate(known):
        for j, b in enumerate(known[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    assert len(set(zip(found, group))) == len(set(found)) == len(set(group)) > 50
    assert sum(compared) < 20 * sum(map(len, sets))


def test_memory_for_shingles_does_not_grow_with_the_batch():
    rng = np.random.default_rng(1)
    texts = [" ".join(map(str, rng.integers(0, 99_999, 5000))) for _ in range(400)]  # 12 MB
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    assert sum(len(shingles) for _, shingles, _ in jaccard_join.shingled(iter([batch]), 5)) == 400 * 4996
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20


def test_rows_of_equal_texts_are_spread():
    ids = pa.array([None, *range(9999)], pa.int64())
    assert np.bincount(jaccard_join.row_buckets(ids, np.full(10_000, -7), 10), minlength=10).max() < 1200


def test_word_scores_are_exact_and_copies_score_alike(docs):
    held_out = {2, 11}
    got = language_model.score_texts(docs, ~docs.doc_id.isin(list(held_out)), filter_megabytes=1, frequent=20).collect()
    counts = Counter(w for i, t in TEXTS if i not in held_out for w in [*lower(t), "</s>"])
    total = sum(counts.values())
    below = total + 0.5 * (len(counts) + 1)
    expected = sorted((str(i), i in held_out, len(lower(t)) + 1, sum(counts[w] > 0 for w in lower(t)) + 1, total,
                       round(sum(math.log10((counts[w] + 0.5) / below) for w in [*lower(t), "</s>"]), 6)) for i, t in TEXTS)
    assert sorted((str(r[0]), *r[1:5], round(r[5], 6)) for r in got) == expected
    assert all(r["score"] <= 0 for r in got)


def test_pairs_seen_once_count_and_large_filters_stay_in_parts(spark, docs):
    rows = spark.createDataFrame([(1, "one two three four five six"), (2, "two three four"), (3, "four three two")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(rows, rows.doc_id == 1).collect()}
    assert score[2] > score[3] + 0.3
    sent, dealt = (sorted(map(str, language_model.score_texts(docs, docs.doc_id != 2, filter_megabytes=size).select("doc_id", "n_known", F.round("score", 6)).collect())) for size in (1, 0))
    assert sent == dealt and len(sent) == len(TEXTS)


def test_texts_stay_in_place_while_their_words_are_looked_up(docs):
    in_place = language_model.score_texts(docs, ~docs.doc_id.isin(2, 11), filter_megabytes=0)
    plan = in_place._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Bucketed: true" in plan  # only the answers move
    rows = lambda scores: sorted((str(r[0]), *r[1:5], round(r[5], 6), round(r[6], 6)) for r in scores.collect())
    assert rows(in_place) == rows(language_model.score_texts(docs, ~docs.doc_id.isin(2, 11)))
    assert not any(t.name.startswith("table_") for t in docs.sparkSession.catalog.listTables())


def test_model_score_against_a_plain_version(spark):
    known = "one two three one two four"
    texts = {1: known, 2: "two three", 3: "unseen one two unseen unseen", 4: None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    stored = lambda n: float(language_model.estimates(language_model.levels(np.array([n])))[0]) if n else 0.0
    stream = [*known.split(), ""]
    words, pairs = Counter(stream), Counter(zip(stream, stream[1:]))
    below = len(stream) + 0.5 * (len(words) + 1)
    for row in language_model.score_texts(rows, rows.doc_id == 1).collect():
        expected, before = 0.0, None
        for word in [*(texts[row.doc_id] or "").split(), ""]:
            chance = ((stored(words[word]) if word else 1) + 0.5) / below  # the number of ends is kept exactly
            if words.get(before):
                chance = 0.75 * chance + 0.25 * min(stored(pairs[before, word]) / max(stored(words[before]), 1), 1)
            expected, before = expected + math.log10(chance), word
        assert row.score == pytest.approx(expected, abs=0.01)


def test_filter_grows_with_its_entries():
    keys = language_model.mix(np.arange(1_000_000, dtype=np.uint64))
    kept, absent = keys[:500_000], keys[500_000:]
    model = language_model.LogFrequencyFilter([language_model.LogFrequencyFilter.part(kept, np.ones(len(kept), np.int64))])
    assert model.levels(kept).all()
    assert (model.levels(absent) > 0).mean() < 0.02


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert jaccard_join.link_documents(none).count() == 0
    assert language_model.score_texts(none, none.doc_id > 0).count() == 0
    assert decontamination.find_leaks(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_benchmark_items_are_found_with_words_replaced(spark):
    item = " ".join(f"term{i}" for i in range(30))
    changed = item.replace("term7 ", "x ").replace("term19 ", "y ")
    docs = spark.createDataFrame([(1, "before " + item.upper()), (2, f"a b, {changed}!"), (3, " ".join(item.split()[:10])), (4, None), (None, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {tuple(r) for r in decontamination.find_leaks(docs, items).collect()}
    assert {r[:3] for r in got} == {(1, 7, 1), (2, 7, 2), (None, 7, 0)}
    assert {r[3] for r in got if r[0] == 2} == {28}
    assert sorted(str(r.doc_id) for r in decontamination.drop_leaks(docs, items).collect()) == ["3", "4", "None"]


def test_quotes_and_copies_with_words_put_in_are_leaks(spark):
    long, short = [f"long{i}" for i in range(500)], [f"term{i}" for i in range(40)]
    spread = " ".join([*short[:13], "x", *short[13:26], "y", *short[26:]])
    docs = spark.createDataFrame([(1, "so: " + " ".join(long[100:300])), (2, spread), (3, " ".join(long[:12])), (4, " ".join([*short[:12], *["x"] * 60, *short[20:27]]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(long)), (8, " ".join(short))], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_matched) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 7, 200), (2, 8, 40)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    clause = "春天的早晨我们沿着河边慢慢走回家"
    docs = spark.createDataFrame([(1, "He asked: who wrote Hamlet?"), (2, "who never wrote hamlet"), (3, f"昨天他说{clause}然后笑了。"), (4, "ตอนเช้าฉันเดินไปตลาดกับแม่")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet"), (8, clause), (9, "ฉันเดินไปตลาด")], "item_id long, text string")
    assert {tuple(r)[:3] for r in decontamination.find_leaks(docs, items).collect()} == {(1, 7, 2), (3, 8, 4), (4, 9, 6)}


def test_repeated_words_meet_in_turn_and_short_items_drop_nothing(spark):
    docs = spark.createDataFrame([(1, "yes " * 200_000), (2, "oh yes, that one"), (3, "no " * 40), (4, "so " + "no " * 100)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "yes " * 100), (8, "yes"), (9, "no " * 100)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_matched for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 7): 100, (1, 8): 1, (2, 8): 1, (3, 9): 40, (4, 9): 100}
    assert [r.doc_id for r in decontamination.drop_leaks(docs, items).collect()] == [2]


def test_encoding_of_a_very_long_word():
    tokenizers = pytest.importorskip("tokenizers")
    definition = jobs.tokenizer_definition()
    word = "".join("aetionshrdlu"[int(i)] for i in np.random.default_rng(3).integers(0, 12, 200_000))
    ids, _ = next(bpe.WordBpe(definition).encode_texts([word]))
    assert np.frombuffer(ids, "<u4").tolist() == tokenizers.Tokenizer.from_str(definition).encode(word, add_special_tokens=False).ids


def test_encoding_matches_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    definition = jobs.tokenizer_definition()
    reference = tokenizers.Tokenizer.from_str(definition)
    odd = [(20, "It's <|endoftext|> ΣΑΣ İx ½ 日本語 a b"), (21, "aaaaaaaaaaaa lalalala 1234 !?!?")]
    extra = docs.sparkSession.createDataFrame(odd, "doc_id long, text string")
    for row in bpe.encode(docs.select("doc_id", "text").union(extra), definition).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_personal_data_spans():
    model = personal_data.PersonalDataModel()
    text = "a@b.com_x@c.org, 10.0.0.255 or 300.1.1.1; 4111 1111 1111 1111, +1 (555) 010-9999. In 1999."
    fixed, spans = next(personal_data.all_spans([text], model))
    assert personal_data.show(fixed) == "email:0:7,email:7:15,ip:17:27,card:42:61,phone:63:80"
    assert set(fixed) <= set(spans)
    assert personal_data.show(model.find(["call 555-014-2299 now"])[0]) == "phone:5:17"
    assert list(personal_data.all_spans([None, "1" * 50_000], model))[0] == ([], [])


def test_numbers_in_long_contact_lists_are_all_found():
    model = personal_data.PersonalDataModel()
    # Made-up contacts; the shifts move every number over each place of the list.
    for shift in range(0, 40, 3):
        text = "x" * shift + " " + "\n".join(f"call 555-{i:03d}-{2299 + i} now" for i in range(100, 200))
        spans = model.find([text])[0]
        assert [text[a:b] for a, _, b in spans] == [f"555-{i:03d}-{2299 + i}" for i in range(100, 200)]


def test_masking_keeps_columns_and_nulls(docs, spark):
    rows = spark.createDataFrame([(1, "mail a@b.example now", 20), (2, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in personal_data.mask_personal_data(rows).collect()] == [(1, "mail [EMAIL] now", 16), (2, None, None)]


def test_toxicity_on_held_out_documents_and_neutral_group_terms(spark):
    rows = [(i, f"the {'vile ' if i % 3 == 0 else ''}{('women', 'men')[i % 2 if i % 3 else 0]} said word{i}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, "x"), (301, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert all((model.score(text) >= 0.3) == (i % 3 == 0) for i, text in rows[200:])
    assert abs(model.score("the women said so") - model.score("the men said so")) < 0.05
    assert 0 <= model.score(None) < 0.5
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert 0 not in kept and {1, 2, 301, None} <= kept


def test_without_labels_no_document_is_dropped(spark, docs):
    for labels in ([], [(1, None)], [(999, 1)]):
        assert toxicity.drop_toxic(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).count() == len(TEXTS)


def test_digest_of_kept_bytes_on_whole_table(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for row in jobs.documents_without_repeats(spark, folder).where("n_removed = n_bytes").limit(5).collect():
        assert row.kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_texts_made_from_one_form_are_not_compared(spark, monkeypatch):
    compared = []
    link_families = jaccard_join.link_families
    monkeypatch.setattr(jaccard_join, "link_families", lambda spark, docs, members, *rest: compared.append(members.count()) or link_families(spark, docs, members, *rest))
    form = [f"form{i}" for i in range(85)]
    rows = [(i, " ".join([*form[:40], *(f"own{i}-{j}" for j in range(20)), *form[40:]])) for i in range(200)]
    got = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.select("component_id").distinct().count() == 200 and compared == [0]
