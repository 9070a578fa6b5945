"""Connected components of a table of links, without collecting any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans import workspace


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id, named by its smallest id.

    ``links`` has the columns ``a`` and ``b``; returns ``id`` and ``component``
    for each id that occurs. Every round connects an id's larger neighbours,
    then its smaller ones, to the smallest neighbour, until all links lead to
    the component's smallest id; that takes about as many rounds as the
    logarithm of the longest chain. Each round is written to the shared
    folder, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    folder = workspace.new_run_folder(spark, "components")
    a, b = F.col("a"), F.col("b")

    def settled(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{step}"
        df.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().write.parquet(path)
        df = spark.read.parquet(path)
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.countDistinct("a")).first())

    edges, state = settled(links.select("a", "b"), 0)
    step = 0
    while True:
        step += 1
        both = edges.select("a", "b").union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b"))
        # Each id keeps its own link to the smallest neighbour as well.
        large = large.union(least.select("a", F.col("least").alias("b"))).where(a != b).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(small, "a").select(b.alias("a"), F.col("least").alias("b"))
        edges, new = settled(joined.union(small.select("a", F.col("least").alias("b"))), step)
        if new == state:
            break
        state = new
    return edges.select(a.alias("id"), b.alias("component")).union(edges.select(b.alias("id"), b.alias("component")).distinct())
