"""Cleans a corpus for training: each stage reads what the one before it kept.

Stages take the session, the documents and the folder of the other tables, and
return documents with the same columns; the last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import bpe, decontamination, jaccard_join, jobs, personal_data, toxicity
from emporium.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that read as toxic."""
    return toxicity.drop_toxic(docs, jobs.table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, jobs.table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    encoded = bpe.encode(docs.select("doc_id", "text"), jobs.tokenizer_definition())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written to the cluster's shared folder and read again."""
    docs, base = jobs.table(spark, folder, "documents"), shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
