"""Finds passages of benchmark items in training documents, even with words replaced.

A spaced seed is a fixed mask over neighbouring words: some places count, the
others may hold anything. Hashes of the masked words of every place in the
benchmark are joined with those of every place in the documents. A hit aligns
an item with a place in a document; all words under the mask are then compared, the
ignored ones too. Hits close to one another in the document form a passage, and
the item's words that agree anywhere in it are counted, so words put in or left
out do not hide a copy. Items shorter than a mask are found by all their words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 1 counts, 0 is ignored.
MASKS = ("1101011", "1110101", "1011101")
SPAN = max(map(len, MASKS))
#: Seeds of the benchmark that may be sent to every worker, about 60 MB of rows; more are joined by shuffling.
MOST_SENT = 1_000_000
#: Hits whose places in a document are at most so many words apart belong to one passage.
NEAR = 32
#: Words of a document that are handled as one array.
CHUNK = 4096


#: Letters of scripts that put no spaces between words, with their marks.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}&&\p{L}]\p{M}*)"


def words_of(text: Column) -> Column:
    """Lower-case words; everything but letters, digits and marks separates them. In scripts without spaces each letter is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}\p{M}]+"), "")


def whole_seed(places: list[Column], length: int) -> Column:
    """A hash of ``length`` neighbouring words; null where the words end too soon."""
    return F.when(places[length - 1].isNotNull(), F.xxhash64(F.lit(-length), *places[:length]))


def seeds(places: list[Column], lengths: Sequence[int]) -> Column:
    """One hash per mask, from the words at SPAN neighbouring places, and one per length; null where the words end too soon."""
    hashes = []
    for number, mask in enumerate(MASKS):
        counted = [place for place, use in zip(places, mask) if use == "1"]
        hashes.append(F.when(places[len(mask) - 1].isNotNull(), F.xxhash64(F.lit(number), *counted)))
    return F.array(*hashes, *(whole_seed(places, length) for length in lengths))


def with_seeds(texts: DataFrame, key: str, lengths: Sequence[int] = ()) -> DataFrame:
    """A row per place and mask of each text: its ``key``, ``place`` (the word's number, from 0), the words ``near`` and the ``seed``.

    For each of ``lengths``, a further seed stands for so many words without a mask.
    Long texts are cut into arrays of CHUNK words, each with the words that its last masks reach.
    """
    whole = texts.select(key, words_of(F.col("text")).alias("whole"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("whole") - 1, F.lit(0)), F.lit(CHUNK))
    parts = whole.select(key, "whole", F.explode(starts).alias("start")).select(key, "start", F.slice("whole", F.col("start") + 1, F.lit(CHUNK + SPAN - 1)).alias("words"))
    shifted = [F.slice("words", i + 1, F.lit(CHUNK)).alias(f"w{i}") for i in range(SPAN)]
    places = parts.select(key, "start", F.posexplode(F.arrays_zip(*shifted)).alias("at", "near"))
    rows = places.select(key, (F.col("at") + F.col("start")).alias("place"), "near", F.explode(seeds([F.col("near")[f"w{i}"] for i in range(SPAN)], lengths)).alias("seed"))
    return rows.where("seed is not null")


def short_item_seeds(benchmark: DataFrame) -> DataFrame:
    """One row, as from with_seeds, for each item of fewer words than a mask spans."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words").between(1, SPAN - 1))
    near = F.struct(*(F.get("words", F.lit(i)).alias(f"w{i}") for i in range(SPAN)))
    places = [F.get("words", F.lit(i)) for i in range(SPAN)]
    seed = F.coalesce(*(whole_seed(places, length) for length in range(SPAN - 1, 0, -1)))
    return words.select("item_id", F.lit(0).alias("place"), near.alias("near"), seed.alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, long_run: int = 30) -> DataFrame:
    """Documents with a passage that holds ``min_share`` of a benchmark item's words, or ``long_run`` of them.

    Returns ``doc_id``, ``item_id``, ``place`` (the word of the document where
    the item begins, from 0, by the alignment with most words; negative if the
    document starts within the item), ``n_matched`` (the item's words found in
    the passage) and ``n_words`` (the item's). One row is left for each document
    and item: the best passage, the first of equals. An item of fewer words than
    a mask spans is found only where all its words stand in order, so an item of
    one word is found in every document with that word. Words that an item
    repeats count as often as the passage repeats them too. Null or empty texts
    match nothing, and repeated rows of either table count once.
    """
    sizes = benchmark.select("item_id", F.size(words_of(F.col("text"))).alias("n_words"))
    lengths = sorted(row["n_words"] for row in sizes.where(F.col("n_words").between(1, SPAN - 1)).select("n_words").distinct().collect())
    item_seeds = with_seeds(benchmark, "item_id").unionByName(short_item_seeds(benchmark)).join(sizes, "item_id").select(
        "seed", "item_id", "n_words", F.col("place").alias("item_place"), F.col("near").alias("item_near")).distinct()
    item_seeds = item_seeds.withColumn("turn", F.row_number().over(Window.partitionBy("seed", "item_id").orderBy("item_place")) - 1)
    repeats = item_seeds.groupBy("seed", "item_id", "n_words").agg(F.count("*").alias("turns"))
    if item_seeds.count() <= MOST_SENT:
        item_seeds, repeats = F.broadcast(item_seeds), F.broadcast(repeats)
    # A seed that an item holds several times meets them in turn, so that repeated words don't all meet one another.
    in_turn = Window.partitionBy("doc_id", "item_id", "seed").orderBy("place")
    hits = (with_seeds(docs, "doc_id", lengths).join(repeats, "seed").repartition("doc_id", "item_id")
            .withColumn("turn", F.when(F.col("turns") > 1, F.pmod(F.row_number().over(in_turn) - 1, F.col("turns"))).otherwise(0).cast("int"))
            .join(item_seeds.drop("n_words"), ["seed", "item_id", "turn"]))
    agreeing = F.array(*(F.when(F.col("near")[f"w{i}"] == F.col("item_near")[f"w{i}"], F.col("item_place") + i) for i in range(SPAN)))
    aligned = hits.select("doc_id", "item_id", "n_words", F.col("place").alias("at"), (F.col("place") - F.col("item_place")).alias("place"),
                          F.array_compact(agreeing).alias("matched"))
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_order) > NEAR, F.lit(True)).cast("int")
    passages = aligned.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(in_order))
    item = ["doc_id", "item_id", "n_words"]
    by_place = (passages.select(*item, "passage", "place", F.explode("matched").alias("word"))
                .groupBy(*item, "passage", "place").agg(F.collect_set("word").alias("words")))
    found = (by_place.groupBy(*item, "passage")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("words")))).alias("n_matched"),
                  F.max(F.struct(F.size("words").alias("n"), (-F.col("place")).alias("back"))).alias("at"))
             .where((F.col("n_matched") >= F.lit(min_share) * F.col("n_words")) | (F.col("n_matched") >= long_run)))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_matched", "at.n", "at.back", "n_words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).cast("long").alias("place"),
                       F.col("best.n_matched").cast("long").alias("n_matched"), F.col("best.n_words").cast("long").alias("n_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """The documents without a passage that find_leaks reports with at least ``least_words`` matching words.

    Shorter matches, such as an item that is only the word "yes", say nothing
    about where a document comes from. Documents without an id are kept.
    """
    leaks = find_leaks(docs, benchmark).where(F.col("n_matched") >= least_words)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
