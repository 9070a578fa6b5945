"""Exact search of the highest inner products without random access.

Every component of the vectors has a list of its values in order. The lists
are read from the end where a query's products are highest, all to the same
depth. What has been read gives each vector a lower and an upper bound: a
value not read yet is at best the last one read of its list and at worst the
list's other end. Reading stops when no vector but the best can still be one of them;
only the scores of these are then worked out in full.

Vectors and queries are dealt to blocks of bounded size, and a task searches
one block of vectors for one block of queries, some hundred queries at a time.
The best of all blocks are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans import workspace

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 16_384

#: Queries that read the lists together.
TOGETHER = 512

#: Share of a list that the first reading takes; each later one goes twice as deep.
FIRST_READING = 1 / 16


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for each query: query number, vector number and score, best first.

    Vectors and queries hold whole numbers. A vector with the query's own id
    takes no part; equal scores are in the order of ids.
    """
    n, width = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    values = vectors.astype(np.float32)
    lowest, highest = values.min(axis=0, initial=np.inf), values.max(axis=0, initial=-np.inf)
    up, down = np.maximum(queries, 0).astype(np.float32), np.minimum(queries, 0).astype(np.float32)
    # Float sums may be off by this much; the final scores are exact.
    slack = 1e-5 * (np.abs(queries).astype(np.float64) @ np.maximum(np.abs(lowest), np.abs(highest)).astype(np.float64)) + 1
    read_top, read_bottom = np.zeros((n, width), np.float32), np.zeros((n, width), np.float32)
    open_queries, found, depth, columns = np.arange(len(queries)), [], 0, np.arange(width)
    while len(open_queries):
        deeper = min(n, max(k + 1, 2 * depth, math.ceil(n * FIRST_READING)))
        read_bottom[order[depth:deeper], columns] = 1
        read_top[order[n - deeper: n - depth], columns] = 1
        depth = deeper
        last_top, last_bottom = values[order[n - depth], columns], values[order[depth - 1], columns]
        u, d = up[open_queries].T, down[open_queries].T
        known = (values * read_top) @ u + (values * read_bottom) @ d
        upper = known + (1 - read_top) @ (u * last_top[:, None]) + (1 - read_bottom) @ (d * last_bottom[:, None])
        lower = known + (1 - read_top) @ (u * lowest[:, None]) + (1 - read_bottom) @ (d * highest[:, None])
        own = ids[:, None] == query_ids[open_queries][None, :]
        lower[own], upper[own] = -np.inf, -np.inf
        bar = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(open_queries), -np.inf)
        possible = (upper >= bar - 2 * slack[open_queries]) & ~own
        ready = (possible.sum(axis=0) <= k) | (depth == n)
        for i in np.flatnonzero(ready).tolist():
            query, left = open_queries[i], np.flatnonzero(possible[:, i])
            scores = vectors[left] @ queries[query]
            best = np.lexsort((ids[left], -scores))[:k]
            found.append((np.full(len(best), query), left[best], scores[best]))
        open_queries = open_queries[~ready]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    ``vector_column`` is an array of whole numbers. Returns ``query_id``,
    ``rank`` from 1, the id and ``score``; equal scores are in the order of
    ids, and a query with fewer candidates has fewer rows. Rows with a null id
    or vector, or a null in it, take no part, and vectors are compared with
    those of their own length. A row isn't a candidate for its own id; a
    repeated query counts once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    workspace.ship_library(spark)
    folder = workspace.new_run_folder(spark, "top-k")
    vector = F.col(vector_column)
    usable = vectors.where(F.col(id_column).isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    usable.select(F.col(id_column).cast("long").alias("id"), vector.cast("array<long>").alias("v"), F.size(vector).alias("width"),
                  F.coalesce(is_query, F.lit(False)).alias("asks")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = [max(1, math.ceil(n / size)) for n, size in zip(counts, (VECTOR_BLOCK, QUERY_BLOCK))]
    number = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = rows.select("width", number[0].alias("block"), every[1].alias("part"), "id", "v")
    asked = rows.where("asks").dropDuplicates(["id", "v"])
    right = asked.select("width", every[0].alias("block"), number[1].alias("part"), "id", "v")

    def searched(own: pa.Table, asking: pa.Table) -> pa.Table:
        ids, matrix = unpacked(own)
        query_ids, queries = unpacked(asking)
        found = [pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
        for at in range(0, len(queries), TOGETHER):
            query, place, score = search_block(ids, matrix, query_ids[at: at + TOGETHER], queries[at: at + TOGETHER], k)
            found.append(pa.table({"query_id": query_ids[at + query], "id": ids[place], "score": score}))
        return pa.concat_tables(found)

    keys = ("width", "block", "part")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(searched, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of vectors of a block."""
    ids = table.column("id").to_numpy()
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    return ids, flat.reshape(len(ids), -1) if len(ids) else np.zeros((0, 0), np.int64)


def scaled(vector: Column) -> Column:
    """256 times each component, rounded down; null if one isn't a finite number."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(256 * x.cast("double"))))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, by id."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(rows, F.col("vec_id") % 50 == 0)
