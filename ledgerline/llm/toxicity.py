"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms. A factorization machine
also has a short vector for every term, and the dot product of two vectors is
the weight of the pair, so it can learn that an insult together with the
mention of a group is worse than either alone.

Terms are words and their beginnings, known by 64-bit hashes only. The machine
is small: it uses the terms whose frequency differs clearly between toxic and
other texts, and those of pairs that do so together although each alone tells
little. It is fitted to a bounded sample of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.llm.language_id import held_out
from ledgerline.plans import workspace

#: Labelled texts that are used for fitting, at most about this many; a larger table is sampled by its ids' hashes.
SAMPLE_ROWS = 12_000
MAX_TERMS = 8192
MIN_TEXTS = 4
MIN_DEVIATIONS = 4.0
#: The most frequent terms, whose pairs are examined, and how many pairs are used at most.
PAIRED_TERMS, MAX_PAIRS = 1024, 64
MIN_PAIR_DEVIATIONS = 7.0
PREFIXES = (4, 5)  # bytes
TOXIC_FROM = 0.3


def terms(piece: tx.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text: the text's number and the term's hash, in the order of texts."""
    found = tx.words(piece, tx.NO_LETTER)
    hashes, texts = [found.hashes], [found.text]
    for n in PREFIXES:
        longer = found.ends - found.starts > n
        starts = found.starts[longer]
        hashes.append(found.hasher(starts, starts + n) + np.uint64(n))  # a beginning isn't the word of the same letters
        texts.append(found.text[longer])
    return np.concatenate(texts), np.concatenate(hashes)


@dataclass
class FactorizationMachine:
    """Weights and factors of known terms; ``hashes`` is sorted."""

    hashes: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, piece: tx.TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of each text: the text's number and the term's place in ``hashes``, each pair once."""
        texts, hashes = terms(piece)
        if not len(self.hashes):
            return texts[:0], texts[:0]
        filled = np.zeros(1 << 16, bool)
        filled[self.hashes >> np.uint64(48)] = True
        likely = np.flatnonzero(filled[hashes >> np.uint64(48)])  # spares most of the binary searches
        texts, hashes = texts[likely], hashes[likely]
        place = np.searchsorted(self.hashes, hashes).clip(0, len(self.hashes) - 1)
        hit = self.hashes[place] == hashes
        pairs = np.unique(texts[hit] * len(self.hashes) + place[hit])
        return pairs // len(self.hashes), pairs % len(self.hashes)

    def score(self, texts: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """The probability that each of ``n`` texts is toxic."""
        return 1 / (1 + np.exp(-np.clip(self._raw(texts, places, n)[0], -30, 30)))

    def _raw(self, texts: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores before the logistic function, each text's factor sums, and each term's value.

        A text's terms have one value, such that their squares add up to 1: one insult counts alone.
        """
        value = 1 / np.sqrt(np.bincount(texts, minlength=n))[texts]
        own = self.factors[places] * value[:, None]
        sums = np.stack([np.bincount(texts, column, n) for column in own.T], axis=1)
        pairs = (sums**2).sum(axis=1) - np.bincount(texts, (own**2).sum(axis=1), n)
        return self.bias + np.bincount(texts, self.weights[places] * value, n) + pairs / 2, sums, value

    @classmethod
    def fit(cls, hashes: np.ndarray, texts: np.ndarray, places: np.ndarray, toxic: np.ndarray, size: int = 8, rounds: int = 600,
            rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
        """Minimise the logistic loss by AdaGrad over all texts at once."""
        n, k = len(toxic), len(hashes)
        share = (toxic.sum() + 0.5) / (n + 1)
        draw = np.random.default_rng(7).normal(0, 0.1, (k, size))
        model = cls(hashes, float(np.log(share / (1 - share))), np.zeros(k), draw)
        squares = [1e-8, np.full(k, 1e-8), np.full((k, size), 1e-8)]
        for _ in range(rounds if n and k else 0):
            raw, sums, value = model._raw(texts, places, n)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) / n
            each = error[texts] * value
            pull = each[:, None] * (sums[texts] - model.factors[places] * value[:, None])
            slopes = [error.sum(), np.bincount(places, each, k) + decay * model.weights / k,
                      np.stack([np.bincount(places, column, k) for column in pull.T], axis=1) + decay * model.factors / k]
            squares = [s + g * g for s, g in zip(squares, slopes)]
            steps = [rate * g / np.sqrt(s) for s, g in zip(squares, slopes)]
            model = cls(hashes, float(model.bias - steps[0]), model.weights - steps[1], model.factors - steps[2])
        return model


def telling_pairs(texts: np.ndarray, places: np.ndarray, toxic: np.ndarray, terms: int) -> np.ndarray:
    """The terms of pairs whose texts are toxic far more or less often than both terms apart suggest.

    ``places`` numbers the terms below ``terms`` in each of the ``texts``. Each
    term apart shifts the logarithm of the odds; a pair is expected to shift it
    by both.
    """
    has = np.zeros((len(toxic), terms), np.float32)
    has[texts, places] = 1
    both, bad = has.T @ has, has.T @ (has * toxic[:, None].astype(np.float32))
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    single = (np.diag(bad) + share) / (np.diag(both) + 1)
    odds = np.log(single / (1 - single))
    expected = 1 / (1 + np.exp(-np.clip(odds[:, None] + odds[None, :] - np.log(share / (1 - share)), -30, 30)))
    apart = np.abs(bad - both * expected) / np.sqrt(both * expected * (1 - expected) + 1)
    # Terms that nearly always come together, as a word and its beginning, are one term.
    apart[both > 0.8 * np.minimum(np.diag(both)[:, None], np.diag(both)[None, :])] = 0
    first, second = np.nonzero(np.triu(apart >= MIN_PAIR_DEVIATIONS, 1))
    best = np.argsort(-apart[first, second], kind="stable")[:MAX_PAIRS]
    return np.unique(np.concatenate([first[best], second[best]]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> FactorizationMachine:
    """Fit the machine to the labelled ones of ``docs``, or a sample of about ``sample_rows``.

    Rows without a label teach nothing. Without any labelled row every text
    scores one half.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    marked = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("toxic"))
    kept = min(1.0, sample_rows / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < kept * 1_000_000)
    folder = workspace.new_run_folder(spark, "toxicity-sample")
    docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id").select("text", "toxic").write.parquet(folder)
    sample = spark.read.parquet(folder)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for piece in tx.slices(batch.column("text")):
                texts, hashes = terms(piece)
                order = np.lexsort((texts, hashes))
                texts, hashes = texts[order], hashes[order]
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
                known, place = np.unique(hashes[first], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known.view(np.int64)), pa.array(np.bincount(place, minlength=len(known)).astype(float)),
                     pa.array(np.bincount(place, toxic[piece.first:][texts[first]], len(known)).astype(float))],
                    names=["term", "texts", "toxic"])

    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    seen = sample.mapInArrow(counted, "term bigint, texts double, toxic double")
    seen = seen.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where(F.col("texts") >= MIN_TEXTS)
    # How many standard deviations the toxic texts with the term are from what chance would give.
    share = toxic / max(n, 1)
    apart = F.abs(F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * (share * (1 - share) + 1e-9))
    def hashes_of(terms: DataFrame) -> np.ndarray:
        return np.array([r["term"] for r in terms.select("term").collect()], np.int64).view(np.uint64)

    seen = seen.withColumn("apart", apart).persist()
    telling = hashes_of(seen.where(F.col("apart") >= MIN_DEVIATIONS).orderBy(F.desc("apart"), "term").limit(MAX_TERMS))
    frequent = np.sort(hashes_of(seen.orderBy(F.desc("texts"), "term").limit(PAIRED_TERMS)))
    seen.unpersist()
    hashes = np.union1d(telling, frequent)
    known = spark.sparkContext.broadcast(FactorizationMachine(hashes, 0.0, np.zeros(len(hashes)), np.zeros((len(hashes), 1))))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("toxic").to_numpy()
            for piece in tx.slices(batch.column("text")):
                texts, places = known.value.features(piece)
                bounds = np.searchsorted(texts, np.arange(len(piece) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[piece.first: piece.first + len(piece)]),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(places.astype(np.int32)))], names=["toxic", "terms"])

    rows = sample.mapInArrow(looked_up, "toxic double, terms array<int>").toPandas()
    sizes = rows["terms"].map(len).to_numpy(np.int64)
    places = np.concatenate([np.zeros(0, np.int64), *rows["terms"]]).astype(np.int64)
    texts, toxic = np.repeat(np.arange(len(rows)), sizes), rows["toxic"].to_numpy(float)
    # Frequent terms stay only if they tell something, alone or in a pair.
    number = np.searchsorted(frequent, hashes).clip(0, max(len(frequent) - 1, 0))
    paired = frequent[number] == hashes if len(hashes) else np.zeros(0, bool)
    own = paired[places]
    pairs = telling_pairs(texts[own], number[places[own]], toxic, len(frequent)) if len(frequent) and len(toxic) else np.zeros(0, np.int64)
    stays = np.isin(hashes, np.union1d(telling, frequent[pairs]))
    known = stays[places]
    return FactorizationMachine.fit(hashes[stays], texts[known], (np.cumsum(stays) - 1)[places[known]], toxic)


def toxicity(text: Column, model: FactorizationMachine, spark: SparkSession) -> Column:
    """The probability that a text is toxic; a null or empty one has that of a text without known terms."""
    workspace.ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for piece in tx.slices(texts):
            scores.append(shared.value.score(*shared.value.features(piece), len(piece)))
        return pa.array(np.concatenate(scores))

    return score(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
