"""Ready-made jobs over a folder of corpus tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    bpe, decontamination, filter_audit, jaccard_join, language_model, main_text, nearest_vectors, personal_data, simhash, suffix_dedup, toxicity, whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(ids: Column, folds: int) -> Column:
    """A fixed fold number for each document id."""
    return F.crc32(ids.cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under a model learnt from four folds in five."""
    return language_model.score_texts(table(spark, folder, "documents"), fold(F.col("doc_id"), 5) != 1)


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    docs = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_definition())
    return docs.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every document once passages of 100 bytes that occur earlier are removed."""
    docs = suffix_dedup.remove_repeats(table(spark, folder, "documents"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.link_documents(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three folds in four of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = toxicity.train(docs.where(~held_out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest for the fixed patterns."""
    found = personal_data.find_personal_data(F.col("text"))
    docs = table(spark, folder, "documents").select("doc_id", found.alias("found"))
    return docs.select("doc_id", *(F.col(f"found.{kind}").alias(f"n_{kind}") for kind in personal_data.KINDS),
                       F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"), "found.spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for one embedding in twenty."""
    return nearest_vectors.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.group_by_fingerprint(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its eight main components, all with the same variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each order, for every language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
