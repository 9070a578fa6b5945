"""Language identification with n-gram filters that hold all languages at once.

Every language has a set of frequent letter n-grams. The sets are kept as Bloom
filters that are sliced by bit: a slot of the table is a bitmask of languages
(one number for every 64 of them),
so the bitwise AND of an n-gram's few slots gives every language whose filter
contains it. A text's n-grams are counted per language, the expected number of
false positives is taken off, and the language that covers most of the text
wins.

An n-gram belongs to a language if it makes up at least ``MIN_SHARE`` of the
language's n-grams. There can be at most ``1 / MIN_SHARE`` of those, whatever
the corpus size, which bounds what the driver gathers and broadcasts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.plans import workspace

GRAM = 4  # bytes
MIN_SHARE = 1 / 20_000
SLOTS = 1 << 18
HASHES = 3
UNDETERMINED = "und"

#: Share of a text's n-grams from which its language counts as known. Texts of unseen languages and random letters stay below 0.15.
KNOWN_FROM = 0.2

#: A text with fewer letters has too few n-grams for its share to tell an unknown language.
TELLING_LETTERS = 20


def grams(piece: tx.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of letters, as numbers, and the position where each begins.

    Everything but letters counts as a space; n-grams with two adjacent spaces
    and those that reach into the next text are left out.
    """
    data = np.where(tx.NO_LETTER[piece.data], np.uint8(0x20), tx.LOWER[piece.data])
    if len(data) < GRAM:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    last = len(data) - GRAM + 1
    code = np.zeros(last, np.uint32)
    for i in range(GRAM):
        code = (code << np.uint32(8)) | data[i: last + i]
    space = data == 0x20
    double = np.append(space[:-1] & space[1:], False)
    good = np.ones(last, bool)
    for i in range(GRAM - 1):
        good &= ~double[i: last + i]
        cross = piece.offsets[1:-1] - 1 - i
        good[cross[(cross >= 0) & (cross < last)]] = False
    at = np.flatnonzero(good)
    return code[at], at


def _slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    spread = tx.mix(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    for i in range(HASHES):
        yield (spread >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)


@dataclass
class LanguageFilters:
    """The languages, most frequent first, and the table of their bitmasks."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def build(cls, languages: list[str], sets: dict[str, np.ndarray]) -> LanguageFilters:
        table = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
        for number, language in enumerate(languages):
            for slots in _slots(sets.get(language, np.zeros(0, np.uint32))):
                table[number // 64, slots] |= np.uint64(1 << number % 64)
        return cls(languages, table)

    def masks(self, codes: np.ndarray) -> np.ndarray:
        """The bitmasks of languages that contain each n-gram, but for rare false positives."""
        found = np.full((len(self.table), len(codes)), np.uint64(0xFFFFFFFFFFFFFFFF))
        for slots in _slots(codes):
            found &= self.table[:, slots]
        return found

    def covered(self, piece: tx.TextSlice) -> np.ndarray:
        """The share of each text's n-grams that each language contains, corrected for false positives."""
        codes, at = grams(piece)
        bounds = np.searchsorted(at, piece.offsets)
        total, masks = np.diff(bounds), self.masks(codes)
        shares = np.zeros((len(piece), len(self.languages)))
        for number in range(len(self.languages)):
            part, bit = number // 64, np.uint64(number % 64)
            has = (masks[part] >> bit) & np.uint64(1)
            hits = np.diff(np.concatenate([[0], np.cumsum(has, dtype=np.int64)])[bounds])
            false = np.mean((self.table[part] >> bit) & np.uint64(1)) ** HASHES
            shares[:, number] = (hits - false * total) / np.maximum((1 - false) * total, 1)
        return shares.clip(0, 1)


def learn_filters(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageFilters:
    """Filters from all given texts that name a language, however many languages there are.

    Rows without a language teach nothing, null and empty texts no n-grams;
    repeated rows count each time. Other columns are ignored. An empty table
    gives filters without languages, by which every text is undetermined.
    """
    known = docs.where(F.col(lang_column).isNotNull()).select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts of a task are merged as they come, so it gives one row for each of its n-grams.
        names: list[str] = []
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        texts: list[int] = []
        for batch in batches:
            for name in batch.column("lang").unique().to_pylist():
                if name not in names:
                    names.append(name)
                    texts.append(0)
            number = np.array([names.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for n, more in enumerate(np.bincount(number, minlength=len(names)).tolist()):
                texts[n] += more
            fresh = [(keys, counts)]
            for piece in tx.slices(batch.column("text")):
                codes, at = grams(piece)
                of = number[piece.first: piece.first + len(piece)][np.searchsorted(piece.offsets, at, side="right") - 1]
                fresh.append(np.unique(codes | (of.astype(np.uint64) << np.uint64(32)), return_counts=True))
            keys, where = np.unique(np.concatenate([k for k, _ in fresh]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([c for _, c in fresh]), len(keys)).astype(np.int64)
        # A gram of -1 counts the texts.
        lang = np.concatenate([(keys >> np.uint64(32)).astype(np.int64), np.arange(len(names))])
        gram = np.concatenate([(keys & np.uint64(0xFFFFFFFF)).astype(np.int64), np.full(len(names), -1)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(lang)), pa.array(gram), pa.array(np.append(counts, texts).astype(np.int64))],
            names=["lang", "gram", "n"])

    workspace.ship_library(docs.sparkSession)
    sums = known.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    folder = workspace.new_run_folder(docs.sparkSession, "language-grams")
    sums.write.parquet(folder)
    sums = docs.sparkSession.read.parquet(folder)
    totals = sums.groupBy("lang").agg(
        F.sum(F.when(F.col("gram") >= 0, F.col("n"))).alias("total"), F.sum(F.when(F.col("gram") < 0, F.col("n"))).alias("texts"))
    languages = [r["lang"] for r in totals.orderBy(F.desc("texts"), "lang").collect()]
    kept = sums.join(F.broadcast(totals), "lang").where((F.col("gram") >= 0) & (F.col("n") >= MIN_SHARE * F.col("total")))
    sets = kept.select("lang", "gram").toPandas().groupby("lang")["gram"]
    return LanguageFilters.build(languages, {lang: own.to_numpy(np.uint32) for lang, own in sets})


def language(text: Column, filters: LanguageFilters, spark: SparkSession) -> Column:
    """A struct of the predicted language and its share of the text's n-grams (0 to 1).

    A text that is null, empty or has no letter is ``und`` with 0. Where no
    n-gram decides, as in a text of three letters, the most frequent language
    is given, with 0; the more frequent one also wins a tie.
    """
    workspace.ship_library(spark)
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("lang string, share double")
    def best(texts: pa.Array) -> pa.Array:
        model = shared.value
        found, shares = [np.zeros(0, np.int64)], [np.zeros(0)]
        for piece in tx.slices(texts):
            covered = model.covered(piece)
            found.append(covered.argmax(axis=1))
            shares.append(covered.max(axis=1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(found)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(shares))], names=["lang", "share"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("share"))
    if not filters.languages:
        return nothing
    return F.when(text.rlike(r"\p{L}"), best(text)).otherwise(nothing)


def is_known(text: Column, filters: LanguageFilters, spark: SparkSession) -> Column:
    """Whether a text is in one of the learned languages; a text with too few letters to tell counts as known, one without any doesn't."""
    few = text.rlike(r"\p{L}") & ~text.rlike(rf"^(?:\P{{L}}*+\p{{L}}){{{TELLING_LETTERS}}}")
    return (language(text, filters, spark)["share"] >= KNOWN_FROM) | F.coalesce(few, F.lit(False))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of them, by the id's checksum."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    filters = learn_filters(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), filters, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))
