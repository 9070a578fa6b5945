"""Preparing a text corpus for training: filter, de-duplicate and pack ``documents``.

Each stage reads what its predecessor kept. All but the last return the
columns of ``documents``; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, jaccard_join, language_id, packing, toxicity
from ledgerline.plans import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, fitted to the labelled ones, doesn't reject."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model, spark) < toxicity.TOXIC_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are in none of the languages learned from the labelled ones, and those without letters."""
    filters = language_id.learn_filters(docs)
    return docs.where(language_id.is_known(F.col("text"), filters, spark))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id; of rows that repeat it, one."""
    folder = workspace.new_run_folder(spark, "corpus-copies")
    found = exact_dedup.group_copies(docs).where("kept").groupBy("doc_id", "text_sha256").count()
    found.write.parquet(folder)
    digest = F.sha2(exact_dedup.normalised(docs["text"]), 256)

    def rows(where: str) -> DataFrame:
        kept = spark.read.parquet(folder).where(where)
        return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]) & (digest == kept["text_sha256"]), "left_semi")

    again = rows("count > 1").withColumn("digest of text", digest).dropDuplicates(["doc_id", "digest of text"])
    return rows("count = 1").unionByName(again.drop("digest of text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that near copies link, the one with the smallest id."""
    kept = jaccard_join.near_duplicates(docs).where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read again."""
    folder = workspace.new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
