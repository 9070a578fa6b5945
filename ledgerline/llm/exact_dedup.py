"""Exact de-duplication that no large group of copies slows down.

Rows are combined in three steps. Each task first combines the copies that it
reads, then the copies of a text that share a salt meet, then the winners of
the salts. So a text that a third of all rows repeat is spread over many tasks
until only one row per salt is left. Every step compares the full normalised
text beside its digest. As the last one proves that no two texts share a
digest, rows then find their group by digest and salt, again spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Parts that the copies of one text are dealt to.
SALTS = 32


def normalised(text: F.Column) -> F.Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS) -> DataFrame:
    """Every row with the group of equal texts that it belongs to.

    Returns the id, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` (whether the row has that id) and ``text_sha256``. Null, empty and
    white-space texts: null counts as empty, and white space alone equals one
    space. Rows that repeat the id as well are all counted and all returned.
    Other columns of ``docs`` are ignored. Should two different texts ever have
    one digest, the job fails rather than drop one of them.
    """
    rows = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("full"))
    rows = rows.withColumn("text_sha256", F.sha2(F.col("full"), 256)).withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    # Spark combines in each task before it shuffles, on the grouping columns, the full text included.
    winners = rows.groupBy("text_sha256", "salt", "full").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    salts_of_text = Window.partitionBy("text_sha256")
    one_text = F.min("full").over(salts_of_text) == F.max("full").over(salts_of_text)
    size = F.when(one_text, F.sum("n").over(salts_of_text)).otherwise(F.raise_error(F.lit("two texts share a digest")).cast("long"))
    groups = winners.select("text_sha256", "salt", F.min("id").over(salts_of_text).alias("keep_id"), size.alias("group_size"))
    found = rows.select("id", "text_sha256", "salt").join(groups, ["text_sha256", "salt"])
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts among all ``documents``."""
    return group_copies(spark.read.parquet(f"{folder}/documents.parquet"))
