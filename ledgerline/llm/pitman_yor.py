"""Perplexity under a hierarchical Pitman-Yor language model.

A word's probability depends on how the word before it ends. Each ending has a
restaurant whose customers are the words that follow it; a dish is a word. The
tables of all these restaurants are the customers of one parent restaurant,
which stands for words without context, and its own base is uniform.

Seatings are sampled by Gibbs sweeps: all customers of a dish are seated anew,
one after another, given everything else. Words are dealt to buckets by hash,
so a bucket knows a dish in every restaurant and in the parent. The numbers of
tables in whole restaurants, which other buckets hold as well, are estimated
from the bucket's own during the sweeps; predictions use the exact sums over
all buckets. Predictive probabilities are averaged over the samples.

There are ``CONTEXTS`` restaurants at most. Words that make up more than
``FREQUENT`` of the training text can be only ``1 / FREQUENT`` many; their
probabilities go to every task. All other words are looked up where their
bucket is, so no task gets more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.plans import workspace

CONTEXTS = 4096
FREQUENT = 1 / 1000
BUCKET_BYTES = 24_000_000  # of text
SWEEPS, SAMPLES = 6, 4
DISCOUNT, STRENGTH = 0.75, 20.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 100.0

_END = np.uint64(0x9D39247E33776D41)  # stands for the end of a text
_ID = np.dtype([("missing", np.bool_), ("id", np.int64)])


def tokens(piece: tx.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of a slice: the text it lies in, its hash and its context. Each text ends with one end token."""
    found = tx.words(piece)
    starts = np.where(found.ends - found.starts > 3, found.ends - 2, found.starts)  # short words count whole
    ending = (found.hasher(starts, found.ends) % np.uint64(CONTEXTS - 1)).astype(np.uint16) + np.uint16(1)
    ends = np.cumsum(found.counts)
    text = np.insert(found.text, ends, np.arange(len(piece)))
    words = np.insert(found.hashes, ends, _END)
    # A token's context is the ending before it; 0 begins a text.
    begins = ends - found.counts + np.arange(len(piece))
    context = np.zeros(len(words), np.uint16)
    after = np.ones(len(words), bool)
    after[begins] = False
    context[after] = ending
    return text, words, context


def seat(customers: np.ndarray, base: np.ndarray, discount: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat all customers of each dish anew: the number of tables, and the seating's log weight.

    ``base`` is the weight of a new table. The first customers come one by
    one, later ones in groups of an eighth of those seated, so that the
    steps grow with the logarithm of the customers only.
    """
    customers = customers.astype(np.int64)
    tables, weight, seated = np.ones(len(customers)), np.zeros(len(customers)), 1
    rest = np.flatnonzero(customers > 1)
    while len(rest):
        come = np.minimum(1 if seated < 16 else seated // 8, customers[rest] - seated)
        total = base[rest] + np.maximum(seated - discount * tables[rest], 1e-9)
        weight[rest] += come * np.log(total)
        tables[rest] += draw.binomial(come, base[rest] / total)
        seated += 1 if seated < 16 else seated // 8
        rest = rest[customers[rest] > seated]
    return tables, weight


def sample_seatings(word: np.ndarray, context: np.ndarray, count: np.ndarray, words: int, buckets: int, seed: int,
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gibbs samples for the dishes of a bucket.

    ``word`` numbers the bucket's words from 0. Returns for each kept sample
    the tables of each (word, context), and the customers and tables of each
    word in the parent restaurant.
    """
    draw = np.random.default_rng(seed)
    tables, weight = np.ones(len(count)), np.full(len(count), -np.inf)
    customers = np.bincount(word, tables, words)
    parent, parent_weight = np.ones(words), np.full(words, -np.inf)
    kept = []
    for sweep in range(SWEEPS):
        uniform = (PARENT_STRENGTH + PARENT_DISCOUNT * parent.sum() * buckets) / (words * buckets + 1)
        new, new_weight = seat(customers, np.full(words, uniform), PARENT_DISCOUNT, draw)
        # Seating in turn favours some seatings; accepting by weight makes up for it.
        accept = (np.log(draw.random(words)) < new_weight - parent_weight) | (parent > customers)
        parent, parent_weight = np.where(accept, new, parent), np.where(accept, new_weight, parent_weight)
        chance = (customers - PARENT_DISCOUNT * parent + uniform) / (PARENT_STRENGTH + customers.sum() * buckets)
        new_table = STRENGTH + DISCOUNT * np.bincount(context, tables, CONTEXTS) * buckets
        new, new_weight = seat(count, new_table[context] * chance[word], DISCOUNT, draw)
        accept = np.log(draw.random(len(count))) < new_weight - weight
        tables, weight = np.where(accept, new, tables), np.where(accept, new_weight, weight)
        if sweep >= SWEEPS - SAMPLES:
            kept.append((tables, customers, parent))
        customers, parent_weight = np.bincount(word, tables, words), np.full(words, -np.inf)
    return tuple(np.stack(part) for part in zip(*kept))


def _raw(values: np.ndarray, kind: type) -> bytes:
    return np.ascontiguousarray(values, kind).tobytes()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def score_texts(docs: DataFrame, learns: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts under a model of those where ``learns`` holds.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and
    one end for each text. Returns the id, ``n_tokens``, ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (a
    model of single words with one added to each count) and ``score``. A null
    or empty text is its end alone. Rows that share an id are scored together, and
so are those without one.
    Without training texts every token has the probability one. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    folder = workspace.new_run_folder(spark, "pitman-yor")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(1, math.ceil(size / BUCKET_BYTES))

    def split(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The runs of a sorted array."""
        bounds = np.searchsorted(bucket, np.arange(buckets + 1))
        yield from ((b, slice(bounds[b], bounds[b + 1])) for b in range(buckets) if bounds[b] < bounds[b + 1])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in tx.slices(batch.column("text")):
                _, words, context = tokens(piece)
                order = np.lexsort((context, words, words % np.uint64(buckets)))
                words, context = words[order], context[order]
                first = np.ones(len(words), bool)
                first[1:] = (words[1:] != words[:-1]) | (context[1:] != context[:-1])
                at = np.flatnonzero(first)
                n, words, context = np.diff(np.append(at, len(words))), words[at], context[at]
                made = [(b, _raw(words[s], np.uint64), _raw(context[s], np.uint16), _raw(n[s], np.uint32))
                        for b, s in split(words % np.uint64(buckets))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), *[pa.binary()] * 3))],
                                                 names=["bucket", "words", "contexts", "counts"])

    model_columns = ("words", "counts", "parents", "pairs", "seated", "restaurants", "totals")

    def learned(key: tuple, table: pa.Table) -> pa.Table:
        words, word = np.unique(_joined(table.column("words"), np.uint64), return_inverse=True)
        pairs, place = np.unique(word * CONTEXTS + _joined(table.column("contexts"), np.uint16), return_inverse=True)
        count = np.bincount(place, _joined(table.column("counts"), np.uint32), len(pairs)).astype(np.int64)
        word, context = pairs // CONTEXTS, pairs % CONTEXTS
        tables, customers, parent = sample_seatings(word, context, count, len(words), buckets, key[0].as_py())
        restaurants = np.stack([np.bincount(context, count, CONTEXTS), *(np.bincount(context, t, CONTEXTS) for t in tables)])
        totals = [len(words), count.sum(), *customers.sum(axis=1), *parent.sum(axis=1)]
        made = (_raw(words, np.uint64), _raw(np.bincount(word, count, len(words)), np.int64),
                _raw((customers - PARENT_DISCOUNT * parent).T, np.float32), _raw(pairs, np.int64),
                _raw(count - DISCOUNT * tables.mean(axis=0), np.float32), _raw(restaurants, np.float64), _raw(totals, np.float64))
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), **{n: pa.array([v], pa.binary()) for n, v in zip(model_columns, made)}})

    blobs = rows.where("learns").select("text").mapInArrow(counted, "bucket int, words binary, contexts binary, counts binary")
    schema = "bucket int, " + ", ".join(f"{n} binary" for n in model_columns)
    blobs.groupBy("bucket").applyInArrow(learned, schema).write.parquet(f"{folder}/model")
    model = spark.read.parquet(f"{folder}/model")

    # Sums over all buckets; a bucket's share is of the same small size at any input size.
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restaurants, totals = np.zeros((SAMPLES + 1) * CONTEXTS), np.zeros(2 + 2 * SAMPLES)
        for batch in batches:
            for r, t in zip(batch.column("restaurants").to_pylist(), batch.column("totals").to_pylist()):
                restaurants, totals = restaurants + np.frombuffer(r), totals + np.frombuffer(t)
        every = np.concatenate([totals, restaurants])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(every))), pa.array(every)], names=["at", "value"])

    sums = model.select("restaurants", "totals").mapInArrow(summed, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    every = np.array([r["value"] for r in sums.orderBy("at").collect()] or np.zeros(2 + 2 * SAMPLES + (SAMPLES + 1) * CONTEXTS))
    distinct, trained = every[:2]
    at_parent, parent_tables = every[2: 2 + SAMPLES], every[2 + SAMPLES: 2 + 2 * SAMPLES]
    visits, *opened = every[2 + 2 * SAMPLES:].reshape(SAMPLES + 1, CONTEXTS)
    # What a restaurant leaves to its parent, for each sample.
    left = ((STRENGTH + DISCOUNT * np.stack(opened, axis=1)) / (STRENGTH + visits)[:, None]).astype(np.float64)
    uniform = (PARENT_STRENGTH + PARENT_DISCOUNT * parent_tables) / (distinct + 1)

    def chances(seated: np.ndarray, parents: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Log10 of the averaged predictive probabilities."""
        above = (parents + uniform) / (PARENT_STRENGTH + at_parent)
        return np.log10(seated / (STRENGTH + visits[context]) + (left[context] * above).mean(axis=1))

    def plain(count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (trained + distinct + 1))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, count, parents, pairs, seated = (np.frombuffer(row[n], k) for n, k in zip(
                    model_columns, (np.uint64, np.int64, np.float32, np.int64, np.float32)))
                often = np.flatnonzero(count > FREQUENT * trained)
                scores = []
                for w in often.tolist():
                    own, dense = slice(*np.searchsorted(pairs, (w * CONTEXTS, (w + 1) * CONTEXTS))), np.zeros(CONTEXTS)
                    dense[pairs[own] % CONTEXTS] = seated[own]
                    scores.append(_raw(chances(dense, parents.reshape(-1, SAMPLES)[w], np.arange(CONTEXTS)), np.float32))
                yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(count[often]), pa.array(scores, pa.binary())],
                                                 names=["word", "n", "scores"])

    often = model.select(*model_columns[:5]).mapInArrow(common, "word long, n long, scores binary").toPandas()
    often["word"] = often["word"].to_numpy(np.int64).view(np.uint64)
    often = often.sort_values("word")
    shared = spark.sparkContext.broadcast((often["word"].to_numpy(np.uint64), plain(often["n"].to_numpy(np.int64)),
                                           np.frombuffer(b"".join(often["scores"]), np.float32).reshape(-1, CONTEXTS)))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base, scores = shared.value
        for batch in batches:
            ids = np.zeros(len(batch), _ID)
            ids["missing"] = batch.column("id").is_null().to_numpy(zero_copy_only=False)
            ids["id"] = batch.column("id").fill_null(0).to_numpy()
            for piece in tx.slices(batch.column("text")):
                text, words, context = tokens(piece)
                own = ids[piece.first: piece.first + len(piece)]
                name = int(np.sum(tx.mix(own["id"].astype(np.uint64))).view(np.int64))
                place = np.searchsorted(known, words).clip(0, max(len(known) - 1, 0))
                hit = known[place] == words if len(known) else np.zeros(len(words), bool)
                n = len(piece)
                sums = np.stack([np.bincount(text, minlength=n), np.bincount(text[hit], minlength=n),
                                 np.bincount(text[hit], base[place[hit]], n), np.bincount(text[hit], scores[place[hit], context[hit]], n)], axis=1)
                # Finished sums travel under a key of their own, below all buckets.
                made = [(-1 - name % (1 << 30), name, _raw(own, _ID), b"", b"", b"", _raw(sums, np.float64))]
                text, words, context = text[~hit], words[~hit], context[~hit]
                bucket = words % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                text, words, context = text[order], words[order], context[order]
                for b, s in split(bucket[order]):
                    docs, doc = np.unique(text[s], return_inverse=True)
                    made.append((b, name, _raw(own[docs], _ID), _raw(doc, np.uint32), _raw(words[s], np.uint64), _raw(context[s], np.uint16), b""))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int64(), *[pa.binary()] * 5))],
                                                 names=["bucket", "slice", "ids", "docs", "words", "contexts", "sums"])

    def answered(asking: pa.Table, known: pa.Table) -> pa.Table:
        sums = []
        row = known.to_pylist()[0] if len(known) else dict.fromkeys(model_columns, b"")
        words, count, parents, pairs, seated = (np.frombuffer(row[n], k) for n, k in zip(
            model_columns, (np.uint64, np.int64, np.float32, np.int64, np.float32)))
        # One more entry each stands for what wasn't seen.
        count, seated = np.append(count, 0), np.append(seated, np.float32(0))
        parents, pairs = np.concatenate([parents.reshape(-1, SAMPLES), np.zeros((1, SAMPLES), np.float32)]), np.append(pairs, -1)
        for part in asking.to_batches(max_chunksize=1):
            own, doc, asked_words, context, done = (np.frombuffer(part.column(n)[0].as_py(), k) for n, k in zip(
                ("ids", "docs", "words", "contexts", "sums"), (_ID, np.uint32, np.uint64, np.uint16, np.float64)))
            if len(done):
                sums.append(_raw(done, np.float64))
                continue
            place = np.searchsorted(words, asked_words)
            place[(place == len(words)) | (np.append(words, np.uint64(0))[place] != asked_words)] = len(words)
            pair = np.searchsorted(pairs[:-1], place * CONTEXTS + context)
            pair[pairs[pair] != place * CONTEXTS + context] = len(pairs) - 1
            scores = chances(seated[pair], parents[place], context)
            sums.append(_raw(np.stack([np.zeros(len(own)), np.bincount(doc, count[place] > 0, len(own)),
                                       np.bincount(doc, plain(count[place]), len(own)), np.bincount(doc, scores, len(own))], axis=1), np.float64))
        return pa.table({"slice": asking.column("slice"), "ids": asking.column("ids"), "sums": pa.array(sums, pa.binary())})

    def added(parts: pa.Table) -> pa.Table:
        """One row for each text of a slice, from the sums of all buckets."""
        ids, place = np.unique(_joined(parts.column("ids"), _ID), return_inverse=True)
        each = _joined(parts.column("sums"), np.float64).reshape(-1, 4)
        every = np.stack([np.bincount(place, column, len(ids)) for column in each.T], axis=1)
        return pa.table({"id": pa.array(ids["id"], mask=ids["missing"]), **{n: every[:, i] for i, n in enumerate(("n_tokens", "n_known", "base_score", "score"))}})

    requests = rows.select("id", "text").mapInArrow(asked, "bucket int, slice long, ids binary, docs binary, words binary, contexts binary, sums binary")
    answers = requests.groupBy("bucket").cogroup(model.select("bucket", *model_columns[:5]).groupBy("bucket")).applyInArrow(
        answered, "slice long, ids binary, sums binary")
    texts = answers.groupBy("slice").applyInArrow(added, "id long, n_tokens double, n_known double, base_score double, score double")
    sums = [F.sum(n).cast(t).alias(n) for n, t in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    return texts.groupBy(F.col("id").alias(id_column)).agg(*sums).withColumn("train_tokens", F.lit(int(trained)).cast("long"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``, learning from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
