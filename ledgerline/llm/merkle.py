"""Merkle manifests: one digest that stands for a whole dataset, and a proof for each of its rows.

The rows of a group are the leaves of a tree, in order; the groups' roots are
the leaves of a last tree, whose root stands for everything. A changed, missing
or moved row changes the root, and a row is checked against it with the few
digests of its path alone.

A level is built by joining it with itself: a node's siblings have computed
places (the last bit flipped in a binary tree, the other slots of the run
otherwise), so every join is an equijoin of evenly spread keys. The nodes in
slot zero then emit the parents. Levels shrink geometrically, and each is
written before the next one reads it. Paths are gathered the same way from the
root down.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans import workspace

_TREE, _PLACE, _SIZE, _DIGEST = "tree", "place", "nodes of tree", "digest"
_PATH = "array<struct<slot:int,siblings:array<string>>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values; lengths keep neighbours apart, and null differs from every text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(path: Column, digest: Column) -> Column:
    """The root that a leaf's digest leads to by the siblings on its path."""
    def parent(below: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["slot"])
        after = F.slice(step["siblings"], step["slot"] + 1, F.size(step["siblings"]))
        return F.sha2(F.concat(F.array_join(before, ""), below, F.array_join(after, "")), 256)

    return F.aggregate(path, digest, parent)


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: step["siblings"])), ""), 256)


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Number the rows of each tree from 0 by ``order``, and add the tree's size.

    Rows are sorted in ranges, a file for each. A row's place follows from its
    position in the file and the rows of the same tree in earlier files, so no
    task ever holds a whole tree.
    """
    spark = rows.sparkSession
    keys = [_TREE, *order, "tie"]  # equal rows may be many: the last key lets ranges part them
    rows = rows.withColumn("tie", F.monotonically_increasing_id())
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    found = spark.read.parquet(folder).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    runs = found.groupBy(_TREE, "range", "file").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(_TREE).orderBy("range", "file")) - F.col("n")
    whole = F.sum("n").over(Window.partitionBy(_TREE))
    runs = runs.select(_TREE, "range", "file", (earlier - F.col("first")).alias("shift"), whole.alias(_SIZE))
    return found.join(runs, [_TREE, "range", "file"]).withColumn(_PLACE, F.col("row") + F.col("shift")).drop("range", "file", "row", "shift", "tie")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's slot in its run and the digests of the run's other nodes, in order."""
    slot = F.col(_PLACE) % fanout
    found = nodes.withColumn("slot", slot.cast("int"))
    shifted = []
    for shift in range(1, fanout):
        name = f"sibling {shift}"
        other = nodes.select(F.col(_TREE).alias("other tree"), F.col(_PLACE).alias("other place"), F.struct(_PLACE, _DIGEST).alias(name))
        place = F.col(_PLACE).bitwiseXOR(F.lit(1)) if fanout == 2 else F.col(_PLACE) - slot + (slot + shift) % fanout
        found = found.withColumn("sought", place)
        found = found.join(other, (found[_TREE] == other["other tree"]) & (found["sought"] == other["other place"]), "left")
        found = found.drop("sought", "other tree", "other place")
        shifted.append(name)
    siblings = F.array_sort(F.filter(F.array(*shifted), lambda s: s.isNotNull()))
    return found.withColumn("siblings", F.transform(siblings, lambda s: s[_DIGEST])).drop(*shifted)


def _levels(leaves: DataFrame, fanout: int, folder: str) -> list[DataFrame]:
    """All levels of all trees, the leaves first. A tree ends with the level on which it has one node."""
    spark = leaves.sparkSession
    most = leaves.agg(F.max(_SIZE)).first()[0] or 0
    nodes, levels = leaves, []
    while True:
        _with_siblings(nodes, fanout).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        if most <= 1:
            return levels
        most = -(-most // fanout)
        nodes = levels[-1].where((F.col("slot") == 0) & (F.col(_SIZE) > 1)).select(
            _TREE, F.floor(F.col(_PLACE) / fanout).alias(_PLACE), F.ceil(F.col(_SIZE) / fanout).alias(_SIZE),
            F.sha2(F.concat(F.col(_DIGEST), F.array_join("siblings", "")), 256).alias(_DIGEST))


def _with_paths(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The leaves, each with the slots and siblings on its way to its tree's root."""
    above = None
    for level in reversed(levels):
        step = F.when(F.col(_SIZE) > 1, F.array(F.struct("slot", "siblings"))).otherwise(F.array()).cast(_PATH)
        if above is None:
            above = level.withColumn("path", step)
            continue
        parents = above.select(_TREE, F.col(_PLACE).alias("parent"), F.col("path").alias("above"))
        # A tree that has ended has no parents.
        found = level.withColumn("parent", F.floor(F.col(_PLACE) / fanout)).join(parents, [_TREE, "parent"], "left").drop("parent")
        above = found.withColumn("path", F.concat(step, F.coalesce("above", F.array().cast(_PATH)))).drop("above")
    return above


def build_manifest(rows: DataFrame, digest: Column, group: str, order: str, keep: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """Every row with its ``leaf``, its group's ``subroot``, the ``root`` of all and the ``path`` between them.

    Leaves of a group ascend by ``order``, null first, ties by digest. While a
    group has several nodes, every ``fanout`` successive ones (the last run may
    have fewer, even one) become the SHA-256 of their digests. The groups'
    roots, ordered by group with null first, are combined in the same way.
    ``keep`` names further columns to return. Repeated rows are leaves of their
    own; an empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = workspace.new_run_folder(spark, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes first and stays apart
    keep = {f"kept {name}": column for name, column in (keep or {}).items()}
    leaves = rows.select(tree.alias(_TREE), F.col(order).alias("order"), digest.alias(_DIGEST), *(c.alias(n) for n, c in keep.items()))
    levels = _levels(_placed(leaves, ["order", _DIGEST], f"{folder}/leaves"), fanout, f"{folder}/levels")

    def ends(found: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [level.where(F.col(_SIZE) == 1).select(_TREE, _DIGEST) for level in found])

    subroots = ends(levels).select(F.lit("").alias(_TREE), F.col(_TREE).alias("order"), _DIGEST)
    top = _levels(_placed(subroots, ["order"], f"{folder}/subroots"), fanout, f"{folder}/top")
    ways = _with_paths(top, fanout).select(F.col("order").alias(_TREE), F.col(_DIGEST).alias("subroot"), F.col("path").alias("above"))
    root = next((r[_DIGEST] for r in ends(top).collect()), None)  # there is one, or none without rows
    ways.write.parquet(f"{folder}/ways")
    found = _with_paths(levels, fanout).join(spark.read.parquet(f"{folder}/ways"), _TREE)
    return found.select(*(F.col(n).alias(n.removeprefix("kept ")) for n in keep), F.col(_DIGEST).alias("leaf"), "subroot", F.lit(root).alias("root"),
                        F.concat("path", "above").alias("path"))
