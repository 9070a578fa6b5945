"""Dealing documents to shards that are balanced in bytes, tokens and rows at once.

This is vector bin packing: an item's sizes form a vector, a shard has a
vector of residual capacity, and an item goes to the shard where the dot
product of the two is highest. Items are groups of equal texts, so copies stay
together:

- A group with more than ``HEAVY`` of the whole in any dimension is an item of
  its own. There can be only a few such groups by definition.
- All other groups are first gathered into cells by their text's hash; there
  are at most ``CELLS`` cells at any input size.
- Only a group that exceeds a shard's capacity in some dimension is split, by
  its documents' ids, into parts of about ``HEAVY``.

The driver places groups, cells and parts, a bounded list; everything per
document happens in Spark.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans import workspace

CELLS = 8192
HEAVY = 1 / 4096
DIMENSIONS = ("size", "tokens", "rows")


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """A shard for every item, a row of sizes; the largest items first.

    Sizes count as shares of the total, and capacities are equal. The dot
    product is taken with the residual relative to what is left in all shards,
    so that late, small items even out each dimension.
    """
    total = np.maximum(items.sum(axis=0), 1)
    shares = items / total
    room = np.full((shards, items.shape[1]), 1 / shards)
    chosen = np.zeros(len(items), np.int64)
    for i in np.lexsort((np.arange(len(items)), -shares.max(axis=1))):
        chosen[i] = int(np.argmax(room @ shares[i]))
        room[chosen[i]] -= shares[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A shard and a gapless slot there for every document, shards being of nearly equal sizes.

    Returns the id, ``size`` (UTF-8 bytes plus one), ``tokens`` (words),
    ``text_crc32``, ``shard`` from 0 and ``slot``. A null text counts as an
    empty one, of size 1. Equal texts share a shard unless they are too many
    for one. Repeated rows get slots of their own. A table with fewer, or much
    larger, documents than shards can't be even. Other columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    # The texts are read once; what follows works on a narrow table.
    folder = workspace.new_run_folder(spark, "sharding")
    measured.write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")

    sums = [F.sum(d).alias(d) for d in DIMENSIONS]
    total = measured.agg(*(F.greatest(s, F.lit(1)).alias(d) for s, d in zip(sums, DIMENSIONS))).first()
    share = F.greatest(*(F.col(d) / F.lit(total[d]) for d in DIMENSIONS))
    shares = measured.groupBy("group").agg(*sums).select("group", share.alias("share"))
    heavy = [(r["group"], math.ceil(r["share"] / HEAVY) if r["share"] * shards > 1 else 1)
             for r in shares.where(F.col("share") > min(HEAVY, 1 / shards)).collect()]
    parts = spark.createDataFrame(heavy, "group long, parts int")
    cell = F.when(F.col("parts").isNull(), F.pmod(F.col("group"), F.lit(CELLS)))
    # Cells are numbered from 0, parts of heavy groups by a pair of the group and the part.
    celled = measured.join(F.broadcast(parts), "group", "left").select(
        "id", "size", "tokens", "rows", "text_crc32",
        F.when(F.col("parts").isNotNull(), F.col("group")).alias("heavy"),
        F.coalesce(cell, F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("cell"))

    items = celled.groupBy("heavy", "cell").agg(*sums).orderBy("heavy", "cell").collect()
    chosen = place(np.array([[r[d] for d in DIMENSIONS] for r in items], float).reshape(-1, len(DIMENSIONS)), shards)
    filled, placed = [0] * shards, []
    for r, shard in zip(items, chosen.tolist()):
        placed.append((r["heavy"], r["cell"], shard, filled[shard]))
        filled[shard] += r["rows"]
    places = spark.createDataFrame(placed, "heavy long, cell int, shard int, first long")

    order = F.row_number().over(Window.partitionBy("heavy", "cell").orderBy("id", "text_crc32"))
    slotted = celled.withColumn("nth", order)
    same = slotted["heavy"].eqNullSafe(places["heavy"]) & (slotted["cell"] == places["cell"])
    return slotted.join(F.broadcast(places), same).select(
        F.col("id").alias(id_column), "size", "tokens", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all ``documents`` to 16 shards of nearly equal bytes; no shard outlives a change of their number."""
    found = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "tokens")
