"""Phrases whose words occur together more often than apart.

Counting rests on suffixes: every word of a text begins one, of at most
``MAX_WORDS`` words and within its piece of the text. Suffixes are dealt to
buckets by their leading words, so that all that begin with the same phrase
meet, and are sorted there by multikey three-way quicksort: a partition splits
by the word at its depth into smaller, equal and larger, and the size of an
equal partition is the count of a phrase. Partitions that are too small to
hold a frequent phrase are abandoned at once.

Two leading words decide the bucket. Where both are so frequent that their
suffixes could be too many for one task, the next word decides as well; such
phrases are counted in parts, and Spark adds the parts up.

Words are known by 64-bit hashes, and the most frequent ones travel as numbers
of 16 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.plans import workspace

MAX_WORDS = 4
MIN_COUNT = 30
SLICE_BYTES = 4 << 20
#: Suffixes that a bucket gets on average; also the count from which a word is too frequent to decide a bucket.
BUCKET_SUFFIXES = 1 << 21
#: Words that have a number; 0 stands for no word and 1 for any other word.
NUMBERED = (1 << 16) - 2

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True

_WORDS = [f"w{i + 1}" for i in range(MAX_WORDS)]
_PHRASE = ["lang", *_WORDS]


def phrases(words: np.ndarray, weights: np.ndarray, least: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count what suffixes begin with, by multikey three-way quicksort of pointers to them.

    ``words`` has a row for each suffix, 0 where it has ended. ``parts`` numbers
    the first partitions, by 16 bits of what decides their bucket. All
    partitions are split at once, each by the word in its middle. Yields for
    phrases of equal length this length, one suffix of each and the counts. A
    partition whose weight is below ``least`` at its depth is abandoned.
    """
    # A partition is a run of ``order``; it is sorted from the word at its depth on.
    order = np.argsort(parts, kind="stable")
    lengths = np.bincount(parts)
    lengths = lengths[lengths > 0]
    large = np.add.reduceat(weights[order], np.cumsum(lengths) - lengths) >= least[0] if len(order) else np.zeros(0, bool)
    order, lengths = order[np.repeat(large, lengths)], lengths[large]
    depth = np.zeros(len(lengths), np.int64)
    while len(order):
        starts = np.cumsum(lengths) - lengths
        level = np.repeat(depth, lengths)
        own = words[order, level]
        pivot = np.repeat(own[starts + lengths // 2], lengths)
        side = (own >= pivot).astype(np.int64) + (own > pivot)
        # Each side keeps its order: an element moves behind the smaller sides and the earlier elements of its own.
        target = np.repeat(starts, lengths)
        sizes = np.empty((len(lengths), 3), np.int64)
        place = np.zeros(len(order), np.int64)
        for s in range(3):
            chosen = side == s
            before = np.cumsum(chosen) - chosen
            sizes[:, s] = np.add.reduceat(chosen, starts)
            place[chosen] = (before - np.repeat(before[starts], lengths))[chosen]
        shift = np.cumsum(sizes, axis=1) - sizes
        target += place + shift.ravel()[np.repeat(3 * np.arange(len(lengths)), lengths) + side]
        order[target] = order.copy()
        # The new partitions; empty ones vanish.
        filled = np.flatnonzero(sizes.ravel())
        lengths, equal, depth = sizes.ravel()[filled], filled % 3 == 1, depth[filled // 3]
        starts = np.cumsum(lengths) - lengths
        weight = np.add.reduceat(weights[order], starts)
        stays = weight >= least[depth]
        ended = equal & (words[order[starts], depth] == 0)
        stays &= ~ended
        for d in range(words.shape[1]):
            found = stays & equal & (depth == d)
            if found.any():
                yield d + 1, order[starts[found]], weight[found]
        depth = depth + equal
        # One suffix alone, or a phrase of full length, has nothing left to sort, but for the phrases that it goes on with.
        stays &= depth < words.shape[1]
        order, lengths, depth = order[np.repeat(stays, lengths)], lengths[stays], depth[stays]


@dataclass
class FrequentWords:
    """The numbered words by hash, and which are too frequent to decide a bucket."""

    hashes: np.ndarray
    too_many: np.ndarray

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """16-bit numbers of words: 2 and up by place in ``hashes``, or 1."""
        if not len(self.hashes):
            return np.ones(len(words), np.uint16)
        place = np.searchsorted(self.hashes, words).clip(0, len(self.hashes) - 1)
        return np.where(self.hashes[place] == words, place + 2, 1).astype(np.uint16)

    def leading(self, numbers: np.ndarray) -> np.ndarray:
        """How many words of each suffix decide its bucket: up to the first one, from the second on, that isn't too frequent."""
        often = np.concatenate([np.zeros(2, bool), self.too_many])[numbers]
        decides = np.full(len(numbers), 2)
        for d in range(2, numbers.shape[1]):
            decides[often[:, :d].all(axis=1)] = d + 1
        return decides


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted arrays."""
    first = np.zeros(len(keys[0]), bool)
    first[:1] = True
    for key in keys:
        first[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(first)


def _texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, tx.TextSlice, tx.Words]]:
    """The texts of a batch and their words, by language."""
    languages = batch.column("lang").dictionary_encode()
    for number, lang in enumerate(languages.dictionary.to_pylist()):
        own = batch.column("text").filter(pa.array(languages.indices.to_numpy() == number))
        for piece in tx.slices(own, SLICE_BYTES):
            yield lang, piece, tx.words(piece, _BETWEEN)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, piece, found in _texts_by_language(batch):
            hashes, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            starts, lengths = found.starts[first], (found.ends - found.starts)[first]
            data = tx.LOWER[piece.data[tx.ragged(starts, lengths)]]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), pa.array(hashes.view(np.int64)), words, pa.array(n)],
                                             names=["lang", "hash", "word", "n"])


def _suffixes(piece: tx.TextSlice, found: tx.Words, known: FrequentWords) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and hashes of the words of every suffix of two words or more."""
    n = len(found.hashes)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[piece.data])])
    pieces = breaks[found.starts] + found.text  # a new text begins a new piece as well
    hashes, numbers = np.zeros((n, MAX_WORDS), np.uint64), np.zeros((n, MAX_WORDS), np.uint16)
    own = known.numbers(found.hashes)
    for d in range(MAX_WORDS):
        same = np.flatnonzero(pieces[d:] == pieces[: max(n - d, 0)]) if d < n else np.zeros(0, np.int64)
        hashes[same, d], numbers[same, d] = found.hashes[same + d], own[same + d]
    long = numbers[:, 1] > 0 if n else np.zeros(0, bool)
    return numbers[long], hashes[long]


def _routes(hashes: np.ndarray, leading: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that decide each suffix's bucket, and of all its words."""
    route = whole = np.zeros(len(hashes), np.uint64)
    for d in range(hashes.shape[1]):
        whole = tx.mix(whole + hashes[:, d])
        if d:
            route = np.where(leading == d + 1, whole, route)
    return route, whole


def _pack(lang: str, numbers: np.ndarray, hashes: np.ndarray, known: FrequentWords, buckets: int) -> pa.RecordBatch:
    """Equal suffixes combined, as one row for each bucket."""
    leading = known.leading(numbers)
    route, whole = _routes(hashes, leading)
    bucket = (route >> np.uint64(16)) % np.uint64(buckets) * np.uint64(MAX_WORDS + 1) + leading.astype(np.uint64)
    # One number sorts by bucket first; of the hash behind it, as many bits as fit are enough to bring equal suffixes together.
    bits = np.uint64(64 - (buckets * (MAX_WORDS + 1)).bit_length())
    order = np.argsort((bucket << bits) | (whole >> (np.uint64(64) - bits)))
    first = _runs(bucket[order], whole[order])
    counts = np.diff(np.append(first, len(order))).astype(np.uint32)
    order = order[first]
    bucket, numbers, hashes = bucket[order], numbers[order], hashes[order]
    rows = np.append(_runs(bucket), len(bucket))
    made = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        other = hashes[a:b][numbers[a:b] == 1]
        made.append((lang, int(bucket[a]), numbers[a:b].T.tobytes(), other.tobytes(), counts[a:b].tobytes()))
    kinds = (pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    columns = zip(*made) if made else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "bucket", "numbers", "others", "counts"])


def _unpack(table: pa.Table, known: FrequentWords) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes and counts of a bucket's suffixes."""
    every = np.concatenate([np.zeros(2, np.uint64), known.hashes])
    words, counts = [np.zeros((0, MAX_WORDS), np.uint64)], [np.zeros(0, np.uint32)]
    for numbers, others, n in zip(*(table.column(c).to_pylist() for c in ("numbers", "others", "counts"))):
        numbers = np.frombuffer(numbers, np.uint16).reshape(MAX_WORDS, -1).T
        own = every[numbers]
        own[numbers == 1] = np.frombuffer(others, np.uint64)
        words.append(own)
        counts.append(np.frombuffer(n, np.uint32))
    return np.concatenate(words), np.concatenate(counts).astype(np.int64)


def count_phrases(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """The phrases of two words or more that occur ``min_count`` times, as hashes ``w1`` to ``w4`` (0 for none) with their count ``f``."""
    spark = texts.sparkSession
    often = words.groupBy("hash").agg(F.max("n").alias("n")).orderBy(F.desc("n"), "hash").limit(NUMBERED).toPandas()
    hashes = often["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast(FrequentWords(hashes[order], often["n"].to_numpy(np.int64)[order] > BUCKET_SUFFIXES))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(1, math.ceil(total / BUCKET_SUFFIXES))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, piece, found in _texts_by_language(batch):
                yield _pack(lang, *_suffixes(piece, found, shared.value), shared.value, buckets)

    def counted(key: tuple, table: pa.Table) -> pa.Table:
        own, counts = _unpack(table, shared.value)
        leading = key[1].as_py() % (MAX_WORDS + 1)
        parts = _routes(own, np.full(len(own), leading))[0].astype(np.uint16)
        # A phrase shorter than what decides the bucket may go on elsewhere, so its part is kept whatever its size.
        least = np.array([min_count if leading == 2 or d + 1 >= leading else 1 for d in range(MAX_WORDS)])
        made = [np.zeros((0, MAX_WORDS + 1), np.int64)]
        for length, first, n in phrases(own, counts, least, parts):
            if length > 1:
                phrase = own[first].view(np.int64)
                phrase[:, length:] = 0
                made.append(np.column_stack([phrase, n]))
        made = np.concatenate(made)
        return pa.table({"lang": pa.array([key[0].as_py()] * len(made), pa.string()), **{c: made[:, i] for i, c in enumerate([*_WORDS, "f"])}})

    rows = texts.mapInArrow(dealt, "lang string, bucket long, numbers binary, others binary, counts binary")
    schema = "lang string, " + ", ".join(f"{c} long" for c in [*_WORDS, "f"])
    parts = rows.groupBy("lang", "bucket").applyInArrow(counted, schema)
    return parts.groupBy(*_PHRASE).agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)


def _part(first: Column | int, length: Column | int) -> list[Column]:
    """The columns of a phrase's part, filled up with 0."""
    words = F.slice(F.array(*_WORDS), first, length)
    return [F.coalesce(F.get(words, F.lit(i)), F.lit(0)).alias(c) for i, c in enumerate(_WORDS)]


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language, by how much they hold together.

    A-Z is lower-cased. Texts are cut at ``. , ; : ! ?`` and line breaks, and
    phrases of two to four words lie within a piece. A phrase of count ``a``
    scores ``floor(2000000 * a / (l + r))``, where ``l`` and ``r`` count the
    two parts that a cut makes; the cut with the lowest score counts. A phrase
    that a longer one contains in 80 % of its occurrences or more is left out.
    ``n`` counts the words of the language. A null language is ``und``, and a
    null text is empty. Repeated rows count each time; other columns are
    ignored.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    folder = workspace.new_run_folder(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text")).where("text is not null")
    words = texts.mapInArrow(_count_words, "lang string, hash long, word string, n long")
    words.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    count_phrases(texts, words, min_count).write.parquet(f"{folder}/phrases")
    found = spark.read.parquet(f"{folder}/phrases").withColumn("length", F.size(F.array_remove(F.array(*_WORDS), 0)))

    # Every cut of a phrase; the counts of both parts are looked up among phrases and single words.
    single = words.where(F.col("n") >= min_count).select("lang", F.col("hash").alias("w1"), *(F.lit(0).cast("long").alias(c) for c in _WORDS[1:]), F.col("n").alias("f"))
    counts = found.select(*_PHRASE, "f").unionByName(single)
    cuts = found.select("lang", F.struct(*_WORDS).alias("phrase"), F.col("f").alias("a"), *_WORDS, "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    sides = F.array(*(F.struct(F.lit(s).alias("side"), *_part(*at)) for s, at in (("l", (F.lit(1), F.col("cut"))), ("r", (F.col("cut") + 1, F.col("length") - F.col("cut"))))))
    sides = cuts.select("lang", "phrase", "a", "cut", F.inline(sides)).join(counts, _PHRASE)
    cuts = sides.groupBy("lang", "phrase", "a", "cut").agg(*(F.max(F.when(F.col("side") == s, F.col("f"))).alias(s) for s in "lr"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    # Phrases that nearly always go on: the most frequent longer one around each.
    inner = [(first, length) for length in range(2, MAX_WORDS) for first in range(1, MAX_WORDS - length + 2)]
    held = F.array(*(F.when((F.col("length") > length) & (F.col("length") >= first + length - 1), F.struct(*_part(F.lit(first), F.lit(length)))) for first, length in inner))
    held = found.select("lang", F.explode(held).alias("phrase"), F.col("f").alias("longer")).where("phrase is not null")
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(held, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")

    spelled = kept.select("lang", "phrase", "a", "lowest", F.posexplode(F.array(*(F.col(f"phrase.{c}") for c in _WORDS))).alias("at", "hash")).where("hash <> 0")
    spelled = spelled.join(words.where(F.col("n") >= min_count).select("lang", "hash", "word"), ["lang", "hash"])
    spelled = spelled.groupBy("lang", "phrase", "a", "lowest").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "lowest.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    best = spelled.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def phrases_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of every language in ``documents``."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
