"""Text operators against plain versions of themselves, on small made-up rows."""

import re
from collections import Counter
from os import environ, path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import (bpe, exact_dedup, jaccard_join, language_id, packing, pitman_yor, sharding, topk_search, toxicity,
                            url_filters)
from ledgerline.llm import text as tx

BASE = "the quick brown fox jumps over the lazy dog while seven old owls watch from a tall tree near our quiet village".split()
TEXTS = [None, "", "   \n", "One", "one", " ".join(BASE), " ".join(BASE), " ".join(BASE[:-1] + ["town"]), " ".join(BASE).upper(),
         "a  b\tc", "a b c", "l'été   日本語 🎉", " ".join(f"w{i}" for i in range(3000)), "x" * 5000]
DDL = "doc_id long, text string, lang string, node int, cluster int, n string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1, 2, "own") for i, t in enumerate(TEXTS)], DDL)


@pytest.fixture(scope="module")
def vocabulary():
    return path.join(environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_merging_by_rank(vocabulary):
    coder = bpe.encoder(vocabulary)
    peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=coder.rank, special_tokens={})
    draw = np.random.default_rng(3)
    texts = [t or "" for t in TEXTS] + ["".join(draw.choice(list("abest 's\n1é　漢 .,"), 40)) for _ in range(2000)]
    for first, ids, counts in bpe.encode_batch(pa.array(texts), coder, regex.compile(bpe.SPLIT_PATTERN)):
        for text, own in zip(texts[first:], np.split(ids, np.cumsum(counts)[:-1])):
            assert own.tolist() == peer.encode_ordinary(text)
            assert coder.decode(own) == text.encode()


def test_joint_encoding_gives_the_same_ids_and_meets_each_unit_once(vocabulary):
    coder, token_bytes = bpe.joint_encoder(vocabulary)
    draw = np.random.default_rng(4)
    texts = [t or "" for t in TEXTS] + ["".join(draw.choice(list("abest 's\n1é　漢\xa0\x85\x1f .,"), 40)) for _ in range(2000)]
    for column in [pa.array(texts), pa.array(["", None]), pa.array(["one"]), pa.array([" a b", " b a"])]:
        whole = bpe.encode_batch(column, bpe.encoder(vocabulary), regex.compile(bpe.SPLIT_PATTERN))
        for own, joint in zip(whole, bpe.encode_batch_jointly(column, coder, token_bytes), strict=True):
            assert [np.asarray(part).tolist() for part in own] == [np.asarray(part).tolist() for part in joint]

    class Counting:
        seen = 0

        def encode_ordinary(self, text):
            self.seen += len(text)
            return coder.encode_ordinary(text)

    counting = Counting()
    [(_, ids, _)] = bpe.encode_batch_jointly(pa.array([" seven old owls" * 1000] * 3), counting, token_bytes)
    assert len(ids) == 3000 * len(coder.encode_ordinary(" seven old owls")) and counting.seen == len(" seven old owls")


def test_packing_holds_every_token_once_without_padding(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary).toPandas()
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    for _, own in rows.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()][:-1] and own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()][:-1]
        assert own.length.sum() == own.context_size.iloc[0] and bin(own.length.sum()).count("1") == 1
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_copies_by_normalised_text(docs):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.group_copies(docs).collect()}
    full = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(TEXTS)}
    sizes = Counter(full.values())
    for i, text in full.items():
        first = min(j for j, other in full.items() if other == text)
        assert got[i] == (first, sizes[text], first == i)


def linked(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i: i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_copies_equal_comparing_all_pairs(spark, width, percent):
    draw = np.random.default_rng(5)
    texts = list(TEXTS[:11])
    for size in (6, 9, 14, 18, 30, 80, 300):
        first = draw.integers(0, 5000, size)
        for changes in (0, 0, 1, 1, 2, size // 25, size // 20, size // 15):
            other = first.copy()
            other[draw.integers(0, size, changes)] += 5000
            texts.append(" ".join(f"w{i}" for i in other[: size - changes % 2]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(frame, width, percent).collect()}
    assert got == linked(texts, width, percent)


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_NGRAMS, 40_000])
def test_separately_edited_copies_of_one_source_are_linked_through_it(spark, monkeypatch, block):
    # Made-up words. Each copy shares 85 % with the source, two copies only 73 %.
    monkeypatch.setattr(jaccard_join, "BLOCK_NGRAMS", block)
    draw = np.random.default_rng(8)
    texts = [[f"w{i}" for i in range(504)]]
    for copy in range(300):
        texts.append(list(texts[0]))
        for at in draw.choice(np.arange(5, 500, 6), 8, replace=False):
            texts[-1][at] = f"edit{copy}"
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = jaccard_join.near_duplicates(frame).toPandas()
    assert len(got) == 301 and set(got.component_id) == {0}


def test_texts_that_only_share_a_passage_are_not_tied(spark, monkeypatch):
    # Made-up words: 60 texts have half their words in common, and two of them nearly all.
    ties, components = [], jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: ties.append(links.distinct().count()) or components(links))
    passage = " ".join(f"p{i}" for i in range(200))
    texts = [f"{passage} " + " ".join(f"t{n}w{i}" for i in range(200)) for n in range(60)]
    texts.append(texts[7] + " end")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(frame).collect()}
    assert got == {i: i for i in range(60)} | {60: 7}
    assert ties[0] == 1


def test_parity_bits_never_part_linked_sets():
    draw = np.random.default_rng(6)
    for size in (3, 60, 70, 120, 135, 500, 1100):
        shared = jaccard_join.Meetings(80).overlap(size, size * 5 // 4)
        ngrams = draw.integers(0, 1 << 63, size + size * 5 // 4 - shared, dtype=np.uint64)
        one, other = np.sort(ngrams[:size]), np.sort(ngrams[size - shared:])
        linked = 100 * shared >= 80 * len(ngrams)
        sizes = np.array([len(one), len(other)])
        bits, words = jaccard_join.parity_bits(np.concatenate([one, other]), sizes)
        pairs = jaccard_join.possible_links(np.zeros(2, np.int64), np.array([1, 2]), sizes, bits, words, 80)
        assert len(pairs) == 1 or not linked


def test_sets_that_meet_are_tied_by_fewer_pairs_than_there_are_sets():
    # Two sources, each with 40 copies that lack another n-gram, and all meet in both groups.
    draw = np.random.default_rng(9)
    sources = [np.sort(draw.integers(0, 1 << 63, 200, dtype=np.uint64)) for _ in range(2)]
    sets = [np.delete(source, copy) for copy in range(40) for source in sources]
    sizes = np.tile([len(s) for s in sets], 2)
    bits, words = jaccard_join.parity_bits(np.concatenate(sets + sets), sizes)
    nodes = np.tile(draw.permutation(80), 2)
    pairs = jaccard_join.possible_links(np.repeat([5, 3], 80), nodes, sizes, bits, words, 80)
    assert len(pairs) == 78  # the same ones in both groups
    least = np.arange(80)
    for _ in pairs:
        for pair in pairs:
            least[pair] = least[pair].min()
    for source in (0, 1):
        own = nodes[source:80:2]
        assert set(least[own]) == {own.min()}


def test_shards_are_gapless_and_keep_copies_together(docs):
    rows = sharding.shard_documents(docs, shards=3).toPandas()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert len(rows) == len(TEXTS) and sharding.shard_documents(docs.limit(0)).count() == 0
    assert rows.groupby("text_crc32").shard.nunique().max() == 1


def test_only_copies_beyond_a_shard_are_parted(spark):
    texts = [f"text number {i % 100}" for i in range(600)] + ["so many copies"] * 400
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).toPandas()
    parted = rows.groupby("text_crc32").shard.nunique()
    assert sorted(parted)[-2:] == [1, 4] and len(parted) == 101
    assert rows.groupby("shard").size().between(240, 260).all()


def test_the_longest_url_rule_wins(spark):
    urls = [None, "", "no-scheme.org/", "http://ORG", "https://a.example.org/es/x?y#z", "http://example.org/en/12", "http://example.org/en/2",
            "http://notexample.org/es/", "http://x.com/de", "http://x.com/de/", "http://x.com/fr/a"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filters.judge_urls(rows, url_filters.PAGE_RULES).collect()}
    none = (None, "allow")
    assert [got[i] for i in range(len(urls))] == [
        none, none, none, none, ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("org/", "allow"), none,
        ("com/de/", "block"), ("com/fr/", "allow")]


def test_top_k_equals_all_inner_products(spark):
    draw = np.random.default_rng(11)
    vectors = draw.integers(-90, 90, (300, 12))
    vectors[20:40] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()}
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_language_of_texts_that_taught_nothing(spark):
    parts = {"one": ["lorem", "ipsum", "dolor", "amet"], "two": ["wzxk", "qvykz", "jxwqz", "kkzqw"]}
    draw = np.random.default_rng(2)
    rows = [(" ".join(draw.choice(parts[lang], 30)), lang) for lang in ("one", "two") * 20] + [("123", None), (None, "one")]
    filters = language_id.learn_filters(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("ipsum amet lorem",), ("QVYKZ wzxk",), ("12 !",), (None,), ("",)], "text string")
    got = [r[0]["lang"] for r in asked.select(language_id.language(F.col("text"), filters, spark)).collect()]
    assert got == ["one", "two", "und", "und", "und"]


def test_documents_in_no_learned_language_are_dropped(spark):
    # Made-up texts: two languages of four words each, then letters that neither has.
    parts = {"one": ["lorem", "ipsum", "dolor", "amet"], "two": ["wzxk", "qvykz", "jxwqz", "kkzqw"]}
    draw = np.random.default_rng(6)
    rows = [(" ".join(draw.choice(parts[lang], 30)), lang) for lang in ("one", "two") * 20]
    odd = ["".join(draw.choice(list("bcfghn "), 200)), "12 !", None, "", "bcf"]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows + [(t, None) for t in odd])], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(40), 44}


def test_the_machine_learns_a_pair_that_counts_only_together():
    # Made-up features: a text is positive only with both terms.
    hashes, toxic = np.arange(2, dtype=np.uint64), np.array([0, 0, 0, 1] * 50, float)
    texts = np.concatenate([[4 * i + 1, 4 * i + 2, 4 * i + 3, 4 * i + 3] for i in range(50)])
    places = np.array([0, 1, 0, 1] * 50)
    scores = toxicity.FactorizationMachine.fit(hashes, texts, places, toxic).score(texts, places, 200)
    assert scores[:3].max() < 0.3 < 0.7 < scores[3]


def test_terms_that_tell_something_only_in_pairs_are_learned(spark):
    # Made-up texts: toxic when exactly one of two words occurs, so neither tells anything alone.
    draw = np.random.default_rng(13)
    rows = []
    for i in range(1600):
        has = [i % 2, i // 2 % 2]
        rows.append((i, " ".join([*draw.choice(BASE, 6), *(w for w, h in zip(("zorp", "quib"), has) if h)]), int(sum(has) == 1)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic").where("doc_id < 1200"))
    got = frame.where("doc_id >= 1200").select("toxic", toxicity.toxicity(F.col("text"), model, spark).alias("score")).toPandas()
    assert ((got.score > 0.5) == (got.toxic == 1)).mean() > 0.95


def test_a_table_without_words_is_sharded(spark):
    rows = spark.createDataFrame([(i, [None, "", " \n"][i % 3]) for i in range(9)], "doc_id long, text string")
    found = sharding.shard_documents(rows, shards=2).toPandas()
    assert len(found) == 9 and sorted(zip(found.shard, found.slot)) == [(s, i) for s, own in found.groupby("shard") for i in range(len(own))]


def test_known_words_are_likelier_than_unseen_ones(spark):
    draw = np.random.default_rng(4)
    names = [f"w{i}" for i in range(8)]
    rows = [(i, " ".join(draw.choice(names, 50))) for i in range(40)]
    asked = [(100, "w1"), *((101 + i, f"w1 {n}") for i, n in enumerate(names)), (200, "w1 unseen"), (300, None)]
    frame = spark.createDataFrame(rows + asked, "doc_id long, text string")
    got = {r["doc_id"]: r for r in pitman_yor.score_texts(frame, F.col("doc_id") < 100).collect()}
    assert got[300]["n_tokens"] == 1 and got[200]["n_known"] == 2 and got[101]["n_tokens"] == 3
    assert got[100]["train_tokens"] == 40 * 51 and all(r["score"] < 0 for r in got.values())
    assert got[200]["score"] < min(got[101 + i]["score"] for i in range(8))


def test_texts_without_an_id_have_a_row_of_their_own(spark):
    rows = [(0, "a b c"), (None, "a b"), (None, "d"), (1, "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in pitman_yor.score_texts(frame, F.lit(True)).collect()}
    assert got == {0: 4, None: 5, 1: 2}


def test_slices_keep_every_text():
    column = pa.chunked_array([pa.array(["ab", None, "c d"]), pa.array([], pa.string()), pa.array(["", "é" * 9])])
    found = [bytes(p.data[a:b]).decode() for p in tx.slices(column, 4) for a, b in zip(p.offsets, p.offsets[1:])]
    assert found == ["ab", "", "c d", "", "é" * 9]


@pytest.mark.parametrize("percent", [72, 80, 85, 95])
def test_sets_that_just_link_always_share_a_key(percent):
    meetings, draw = jaccard_join.Meetings(percent), np.random.default_rng(percent)
    for size in [*range(meetings.boundary + 1, meetings.boundary + 40, 3), 90, 260, 1000]:
        pairs = 4000 if size < 60 else 200
        for other in {size, size * 100 // percent}:
            shared = meetings.overlap(size, other)
            rows = draw.integers(0, 1 << 63, (pairs, size + other - shared), dtype=np.uint64)
            keys = []
            for part in (rows[:, :size], rows[:, size - shared:]):
                owner, key = meetings.large_keys(np.sort(part, axis=1).ravel(), np.full(pairs, part.shape[1]))
                keys.append(tx.mix(key) + owner.astype(np.uint64))
            assert len(np.unique(np.concatenate([owner[np.isin(keys[1], keys[0])]]))) == pairs


def test_sets_that_no_turn_settles_meet_by_single_ngrams(monkeypatch):
    monkeypatch.setattr(jaccard_join.Meetings, "_parts", lambda self, largest: 2)
    meetings, draw = jaccard_join.Meetings(80), np.random.default_rng(5)
    for _ in range(200):
        ngrams = draw.integers(0, 1 << 63, 110, dtype=np.uint64)
        one, other = (meetings.large_keys(np.sort(own), np.array([len(own)]))[1] for own in (ngrams[:99], ngrams[11:]))
        assert np.isin(one, other).any()


def test_more_than_64_languages_are_told_apart(spark):
    draw = np.random.default_rng(4)
    words = [["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(30)] for _ in range(70)]
    rows = [(" ".join(draw.choice(own, 40)), f"l{i:02}") for i, own in enumerate(words) for _ in range(4)]
    frame = spark.createDataFrame(rows, "text string, lang string")
    found = frame.select("lang", language_id.language(F.col("text"), language_id.learn_filters(frame), spark)["lang"].alias("got"))
    assert found.where("lang = got").count() == len(rows)


def test_copies_of_one_text_meet_across_salts(spark):
    # Made-up rows: one text repeated with different white space, a repeated id, and texts that count as empty.
    texts = ["same  text", "same\ttext"] * 200 + [None, "", " ", "\n\t", "other"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(404, "other")]
    got = exact_dedup.group_copies(spark.createDataFrame(rows, "doc_id long, text string"), salts=7).toPandas()
    groups = got.groupby("keep_id").agg(rows=("doc_id", "size"), size=("group_size", "max"), kept=("kept", "sum"))
    assert len(got) == len(rows)
    assert groups.to_dict("index") == {0: {"rows": 400, "size": 400, "kept": 1}, 400: {"rows": 2, "size": 2, "kept": 1},
                                       402: {"rows": 2, "size": 2, "kept": 1}, 404: {"rows": 2, "size": 2, "kept": 2}}
