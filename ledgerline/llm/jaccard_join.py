"""Exact similarity join of texts by the Jaccard similarity of their word n-grams.

Documents are linked when their sets of n-grams overlap enough. The join is
aware of set sizes:

- For small sets all subsets of one fixed size are enumerated, the size of the
  overlap that two sets need to be linked. Linked sets share such a subset.
- For large sets that would be far too many. Their n-grams are dealt to parts
  by hash. A set that fills more parts than the number of n-grams in which
  linked sets may differ has at least one filled part in common with each of
  them. A set that fills fewer is dealt again, and so is any other such set, so
  two of them meet at a later turn. The few that no turn settles meet by single
  n-grams: the first of each set in one order of all. An inverted list names
  the sets that hold a part. Unlike lists of single n-grams these stay short
  when a passage recurs in many otherwise different documents.

The boundary is the largest size at which enumerating costs no more than the
lists. Sets that meet are then compared in full, n-gram by n-gram.

Equal sets are one node from the start. Sets that share a passage only meet as
well, the more often the more texts there are. So each set has a row of parity
bits, about one for each n-gram: two sets differ in at least as many n-grams
as their bits do. Of the nodes that meet at a key, only those whose bits differ
little enough for a link are tied, and tied nodes form clusters. Nodes that are
tied through others get no tie of their own, so ties never outnumber the nodes
that meet. A cluster's sets are compared in one task; if they are many, each meets only
those near its own size, block by block if these are still many.
A comparison takes one set against all others at a time and stops as soon as
the cluster hangs together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.llm.components import connected_components
from ledgerline.plans import workspace

#: Growth of the size classes of large sets.
CLASS_GROWTH = 1.4

#: How often a large set is dealt to parts at most, until it fills enough of them.
TURNS = 4

#: N-grams of a cluster that one task compares at most; a larger cluster is divided by size, then into pairs of blocks.
BLOCK_NGRAMS = 6_000_000

_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingle_sets(piece: tx.TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, sorted, as hashes, and how many each text has.

    A text with fewer words than ``width`` has its whole sequence as its only one.
    """
    found = tx.words(piece)
    ends = np.cumsum(found.counts)
    begins = ends - found.counts
    n = np.where(found.counts > 0, np.maximum(found.counts - width + 1, 1), 0)
    at = tx.ragged(begins, n)
    last = np.repeat(ends, n)
    padded = np.append(found.hashes, np.zeros(width, np.uint64))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(width):
        hashes += np.where(at + i < last, padded[at + i], np.uint64(0)) * _STEPS[i]
    hashes = tx.mix(hashes)
    bounds = np.concatenate([[0], np.cumsum(n)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    text = np.repeat(np.arange(len(piece)), n)
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.bincount(text[fresh], minlength=len(piece)).astype(np.int64)


def set_nodes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have the same."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(hashes ^ _STEPS[7]), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return tx.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


class Meetings:
    """The keys under which sets meet: every linked pair has at least one in common."""

    def __init__(self, percent: int) -> None:
        if not 72 <= percent <= 100:
            raise ValueError("the similarity must be from 72 to 100 percent")
        self.percent = percent
        self.boundary = 1
        while self._subsets(self.boundary + 1) <= self._parts(self.boundary + 1) * 2 + self.boundary + 1:
            self.boundary += 1
        lower = [self.boundary + 1]
        while lower[-1] < 1 << 40:
            lower.append(int(lower[-1] * CLASS_GROWTH) + 1)
        self.lower = np.array(lower)
        self.parts = np.array([self._parts(b - 1) for b in lower[1:]])

    def overlap(self, a: int, b: int) -> int:
        """N-grams that linked sets of these sizes share at least."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def _partners(self, size: int) -> range:
        return range(-(-self.percent * size // 100), size * 100 // self.percent + 1)

    def _subsets(self, size: int) -> int:
        return sum(comb(size, self.overlap(size, other)) for other in self._partners(size))

    def _parts(self, largest: int) -> int:
        """Parts for pairs whose smaller set has at most ``largest`` n-grams: so many that most sets fill enough of them."""
        enough = parts = largest * (100 - self.percent) // self.percent + 1
        while parts < 2 * enough:
            empty = parts * exp(-largest / parts)
            if parts - empty - sqrt(empty) >= enough:
                break
            parts += 1 + parts // 100
        return parts

    def small_keys(self, own: np.ndarray) -> set[int]:
        """A key for every subset of the overlap's size, for partners where the smaller set is within the boundary."""
        size, values, keys = len(own), [int(v) for v in tx.mix(own ^ _STEPS[6])], set()
        total = sum(values)
        for other in self._partners(size):
            lo, hi = sorted((size, other))
            if lo > self.boundary:
                continue
            tag = (lo << 20 | hi) * int(_STEPS[5])
            for left_out in combinations(values, size - self.overlap(lo, hi)):
                keys.add((total - sum(left_out) + tag) & 0xFFFFFFFFFFFFFFFF)
        return keys

    def large_keys(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A key for every part of the large sets, and the set each belongs to.

        A set is dealt for its own size class, and for the class below if that has possible partners.
        """
        own = np.searchsorted(self.lower, sizes, side="right") - 1
        smallest = -(-self.percent * sizes // 100)
        texts, keys = [], []
        unsettled = np.zeros(len(sizes), bool)
        for down in (0, 1):
            label = own - down
            left = (label >= 0) & (smallest < self.lower[np.clip(label, 0, None) + 1])
            for turn in range(TURNS):
                left = self._deal(hashes, sizes, label, left, turn, texts, keys)
            unsettled |= left
        # Linked sets share one of the first n-grams in any common order; those of a set are sorted.
        first = np.where(unsettled, sizes - smallest + 1, 0)
        texts.append(np.repeat(np.arange(len(sizes)), first))
        keys.append(tx.mix(hashes[tx.ragged(np.cumsum(sizes) - sizes, first)] ^ _STEPS[5]))
        return np.concatenate(texts), np.concatenate(keys)

    def _deal(self, hashes: np.ndarray, sizes: np.ndarray, label: np.ndarray, fits: np.ndarray, turn: int, texts: list,
              keys: list) -> np.ndarray:
        """Add the keys of the sets that ``fits`` names; returns which of them fill too few parts to meet every partner."""
        if not fits.any():
            return fits
        own_class = np.clip(label, 0, None)
        parts = np.where(fits, self.parts[own_class], 0)
        first = np.cumsum(parts) - parts
        chosen = np.repeat(fits, sizes)
        text = np.repeat(np.arange(len(sizes)), sizes)[chosen]
        dealt = tx.mix(hashes[chosen] + _STEPS[turn])
        slot = first[text] + ((dealt >> np.uint64(32)) * parts[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, slot, tx.mix(dealt))
        filled = np.bincount(slot, minlength=len(sums)) > 0
        owner = np.repeat(np.arange(len(sizes)), parts)
        tag = (label[owner] * TURNS + turn).astype(np.uint64) * _STEPS[3] + (np.arange(len(sums)) - first[owner]).astype(np.uint64) * _STEPS[4]
        texts.append(owner[filled])
        keys.append(tx.mix(sums + tag)[filled])
        smaller = np.minimum(sizes, self.lower[own_class + 1] - 1)
        return fits & (np.bincount(owner[filled], minlength=len(sizes)) <= smaller * (100 - self.percent) // self.percent)


def parity_bits(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parity of the n-grams that fall on each bit, in words of 64 bits, and how many words each set has.

    That number is a power of two, so the bits of a set folded in half are those it would have with half as many.
    """
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    first = np.repeat(np.cumsum(words) - words, sizes) * 64
    bit = (tx.mix(hashes ^ _STEPS[2]) & (np.repeat(words, sizes) * 64 - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(first + bit, minlength=int(words.sum()) * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64), words


def meeting_groups(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups of two or more nodes that share a key, each group once: its number and its nodes."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[fresh], nodes[fresh]
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = counts[at] > 1
    nodes, counts = nodes[shared], counts[counts > 1]
    groups = set_nodes(nodes.view(np.uint64), counts)
    _, once = np.unique(groups, return_index=True)
    rows = tx.ragged((np.cumsum(counts) - counts)[once], counts[once])
    return np.repeat(groups[once], counts[once]), nodes[rows]


def possible_links(groups: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, bits: np.ndarray, words: np.ndarray,
                   percent: int) -> np.ndarray:
    """Pairs of nodes that tie together all nodes of a group whose sizes and parity bits allow a link.

    Nodes that are tied through others need no pair of their own, so n nodes
    give fewer than n pairs. All are compared with the smallest node of their
    group first: groups that share most of their nodes then give the same pairs.
    """
    order = np.lexsort((nodes, sizes, groups))
    groups, nodes, sizes, begins, words = groups[order], nodes[order], sizes[order], (np.cumsum(words) - words)[order], words[order]

    def folded(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        at = tx.ragged(begins[rows], length)
        twice = np.repeat(words[rows] > length, length)
        out = bits[at]
        out[twice] ^= bits[(at + np.repeat(length, length))[twice]]
        return out

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        fits = np.flatnonzero(100 * small >= percent * large)
        a, b = a[fits], b[fits]
        length = np.minimum(words[a], words[b])
        differing = np.bitwise_count((folded(a, length) ^ folded(b, length)).view(np.uint64)).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(differing)])
        ends = np.cumsum(length)
        total = sizes[a] + sizes[b]
        out = np.zeros(len(small), bool)
        out[fits] = sums[ends] - sums[ends - length] <= total - 2 * -(-percent * total // (100 + percent))
        return out

    _, first, at, counts = np.unique(groups, return_index=True, return_inverse=True, return_counts=True)
    component, apart = np.arange(len(groups)), counts.copy()  # named by one of its rows; components of each group
    found = [np.zeros((0, 2), np.int64)]

    def tie(a: np.ndarray, b: np.ndarray) -> None:
        """Compare the rows ``a``, one for each group, with rows of their groups that aren't tied to them yet."""
        nonlocal component
        new = component[a] != component[b]
        a, b = a[new], b[new]
        near = alike(a, b)
        joined, once = np.unique(component[b[near]], return_index=True)
        if len(joined):
            a, b = a[near][once], b[near][once]
            found.append(np.stack([nodes[a], nodes[b]], axis=1))
            renamed = np.arange(len(component))
            renamed[joined] = component[a]
            component = renamed[component]
            np.subtract.at(apart, at[a], 1)

    tie(np.lexsort((nodes, at))[first][at], np.arange(len(groups)))
    # Rows of a group ascend by size, so a row's larger partners follow it.
    ends = np.searchsorted(at << 32 | sizes, at << 32 | sizes * 100 // percent, side="right")
    turn, left = 0, np.flatnonzero(apart > 1)
    while len(left):
        row = first[left] + turn
        partners = ends[row] - row - 1
        tie(np.repeat(row, partners), tx.ragged(row + 1, partners))
        turn += 1
        left = left[(apart[left] > 1) & (counts[left] > turn + 1)]
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def settle(nodes: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest node that each set is linked to, directly or through others, among the given sets.

    One set at a time is compared with all others through the lists of its
    n-grams. Every set outside the largest component gets its turn, so no link
    between components is missed; inside it the links don't matter.
    """
    owner = np.repeat(np.arange(len(nodes)), sizes)
    order = np.argsort(hashes, kind="stable")
    owners = owner[order]
    _, number, lengths = np.unique(hashes, return_inverse=True, return_counts=True)
    begins, bounds = np.cumsum(lengths) - lengths, np.concatenate([[0], np.cumsum(sizes)])
    central = np.argsort(-np.bincount(owner, lengths[number], len(nodes)), kind="stable")
    component, waiting = np.arange(len(nodes)), np.ones(len(nodes), bool)
    largest, turn = -1, 0
    while turn < len(central):
        i = central[turn]
        turn += 1
        if component[i] == largest or not waiting[i]:
            continue
        waiting[i] = False
        own = number[bounds[i]: bounds[i + 1]]
        shared = np.bincount(owners[tx.ragged(begins[own], lengths[own])], minlength=len(nodes))
        linked = 100 * shared >= percent * (sizes[i] + sizes - shared)
        joined = np.unique(component[linked])
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined[0]
        counts = np.bincount(component)
        if counts.argmax() != largest:
            # Members of a former largest component that were passed over get their turn after all.
            largest, turn = int(counts.argmax()), 0
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, component, nodes)
    return least[component]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The component of linked documents that each document belongs to.

    Two documents are linked when 100 times their sets' intersection is at
    least ``percent`` times the union; words are split at ASCII white space,
    with A-Z lower-cased. Returns the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable by links, the own one included. A null, empty or
    white text has no n-grams and stays alone. Rows with the same id count as
    one document for components and each get a row. Other columns of ``docs``
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    folder = workspace.new_run_folder(spark, "near-duplicates")
    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    meetings = Meetings(percent)

    def per_slice(make: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in tx.slices(batch.column("text")):
                    yield make(batch, piece, *shingle_sets(piece, width))
        return run

    def sized(batch: pa.RecordBatch, piece: tx.TextSlice, hashes: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        bits, words = parity_bits(hashes, sizes)
        offsets = pa.array(np.concatenate([[0], np.cumsum(words)]).astype(np.int32))
        return pa.RecordBatch.from_arrays([batch.column("id").slice(piece.first, len(piece)), pa.array(set_nodes(hashes, sizes)),
                                           pa.array(sizes), pa.ListArray.from_arrays(offsets, pa.array(bits))], names=["id", "node", "n", "bits"])

    narrow.mapInArrow(per_slice(sized), "id long, node long, n long, bits array<long>").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    nodes = members.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.min("n").alias("n"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for piece in tx.slices(batch.column("text")):
                hashes, sizes = shingle_sets(piece, width)
                own = set_nodes(hashes, sizes)
                texts, made = meetings.large_keys(hashes, sizes)
                keys.append(made)
                nodes.append(own[texts])
                ends = np.cumsum(sizes)
                for i in np.flatnonzero((sizes > 0) & (sizes <= meetings.boundary * 100 // percent)).tolist():
                    made = np.fromiter(meetings.small_keys(hashes[ends[i] - sizes[i]: ends[i]]), np.uint64)
                    keys.append(made)
                    nodes.append(np.full(len(made), own[i]))
            key, node = np.concatenate(keys), np.concatenate(nodes)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node)], names=["key", "node"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column("key").to_numpy(), b.column("node").to_numpy()) for b in batches]
        if rows:
            groups, node = meeting_groups(np.concatenate([k for k, _ in rows]), np.concatenate([n for _, n in rows]))
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(node)], names=["group", "node"])

    def tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows:
            bits = rows.column("bits").combine_chunks()
            pairs = possible_links(*(rows.column(c).to_numpy() for c in ("group", "node", "n")), bits.flatten().to_numpy(),
                                   bits.value_lengths().to_numpy().astype(np.int64), percent)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    keys = narrow.mapInArrow(keyed, "key long, node long")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), narrow.rdd.getNumPartitions())
    meeting = keys.repartition(parts, "key").mapInArrow(met, "group long, node long").distinct()
    marks = members.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))
    candidates = connected_components(meeting.join(marks, "node").repartition(parts, "group").mapInArrow(tied, "a long, b long"))

    # Sizes of linked sets are in the same or in neighbouring grades; the percent less keeps rounding from parting them.
    # In a large cluster, each two neighbouring grades are a cluster of their own.
    met_sets = nodes.select("id", "n", F.col("node").alias("own")).join(candidates.withColumnRenamed("id", "own"), "own")
    totals = met_sets.groupBy("component").agg(F.sum("n").alias("total"))
    grade = F.floor(F.log("n") / log(100 / (percent - 1)))
    grades = F.explode(F.when(F.col("total") > BLOCK_NGRAMS, F.array(grade, grade + 1)).otherwise(F.array(F.lit(-1).cast("long"))))
    clustered = met_sets.join(totals, "component").select("id", "n", "own", "component", grades.alias("grade")).withColumn(
        "component", F.xxhash64("component", "grade"))

    # One document's text per set that met another. Of n blocks of a large cluster, each meets every other in a
    # task of the two; with up to two, one task has them all.
    blocks = clustered.groupBy("component").agg(F.ceil(F.sum("n") * 2 / F.lit(BLOCK_NGRAMS)).cast("int").alias("blocks"))
    block = F.when(F.col("blocks") > 2, F.pmod(F.xxhash64("own"), F.col("blocks"))).otherwise(0).cast("int")
    chosen = clustered.join(blocks, "component").select("id", "own", F.col("component").alias("cluster"), "blocks", block.alias("block"))

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in tx.slices(batch.column("text")):
                hashes, sizes = shingle_sets(piece, width)
                rows = batch.slice(piece.first, len(piece))
                good = set_nodes(hashes, sizes) == rows.column("own").to_numpy()  # not another row of the same id
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("cluster", "blocks", "block", "own")), pa.array(sizes),
                     pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))],
                    names=["cluster", "blocks", "block", "node", "n", "ngrams"]).filter(pa.array(good))

    sets = narrow.join(chosen, "id").mapInArrow(fetched, "cluster long, blocks int, block int, node long, n long, ngrams array<long>")
    other = F.explode(F.when(F.col("blocks") <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = sets.withColumn("other", other).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "n", "ngrams")

    def compared(table: pa.Table) -> pa.Table:
        node, n = table.column("node").to_numpy(), table.column("n").to_numpy()
        flat = table.column("ngrams").combine_chunks().flatten().to_numpy().view(np.uint64)
        return pa.table({"a": settle(node, flat, n, percent), "b": node})

    links = dealt.groupBy("cluster", "low", "high").applyInArrow(compared, "a long, b long")
    named = nodes.select(F.col("node").alias("b"), F.col("id").alias("id_b"))
    links = links.where("a != b").join(named, "b").join(nodes.select(F.col("node").alias("a"), F.col("id").alias("id_a")), "a")
    linked = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    groups = nodes.join(linked, "id", "left").select("node", F.coalesce("component", "id").alias("component_id"))
    found = members.join(groups.withColumn("some", F.lit(True)), "node", "left")
    alone = F.col("some").isNull() | (F.col("n") == 0)
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all ``documents`` that share at least 85 % of their four-word n-grams."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
