"""Merkle manifests against plain recursion, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i: i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_trees(spark, fanout):
    # Repeated rows, a null group, a group of one, null and clashing columns.
    rows = [(i % 23, f"text {i % 23}", "ab"[i % 2], i) for i in range(40)] + [(None, None, None, 1), (5, "", None, 2), (7, "é", "c", 3)]
    frame = spark.createDataFrame(rows, "id long, text string, part string, tree int")
    found = merkle.build_manifest(frame, merkle.row_digest(F.col("id"), F.col("text")), "part", "id", {"id": F.col("id"), "part": F.col("part")}, fanout)
    found = found.withColumn("folded", merkle.fold(F.col("path"), F.col("leaf"))).withColumn("false", merkle.fold(F.col("path"), F.lit(digest("other")))).collect()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]))

    subroots = {}
    for part in (None, "a", "b", "c"):
        own = sorted((r for r in rows if r[2] == part), key=lambda r: (r[0] is not None, r[0] or 0))
        subroots[part] = root_of([leaf(r) for r in own], fanout)
    root = root_of(list(subroots.values()), fanout)
    assert sorted((str(r["id"]), r["leaf"]) for r in found) == sorted((str(r[0]), leaf(r)) for r in rows)
    assert all(r["subroot"] == subroots[r["part"]] and r["root"] == r["folded"] == root != r["false"] for r in found)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a")], "id long, part string")
    row, = merkle.build_manifest(one, merkle.row_digest(F.col("id")), "part", "id").collect()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:1") and row["path"] == []
    assert merkle.build_manifest(one.limit(0), merkle.row_digest(F.col("id")), "part", "id").count() == 0
