"""Phrase mining against counting every phrase in a dictionary, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import collocations


def mined(rows, top, least):
    """The same result from plain counters."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = set()
    for lang, own in counts.items():
        phrases = [p for p, a in own.items() if len(p) > 1 and a >= least]
        longer = Counter()
        for p in phrases:
            for part in (p[i: i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)):
                longer[part] = max(longer[part], own[p])
        ranked = []
        for p in phrases:
            if 100 * longer[p] < 80 * own[p]:
                score, cut = min((2_000_000 * own[p] // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -own[p], " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(12)
    names = ["the", "of", "New", "York", "new", "é", "漢字", "x", "a-b", "city", "hall"]
    share = np.array([30, 20, 9, 9, 4, 4, 4, 4, 4, 6, 6]) / 100
    gaps = [" ", " ", " ", " ", "\t", "  ", ". ", "\n", ", "]
    texts = ["".join(w + g for w, g in zip(draw.choice(names, 200, p=share), draw.choice(gaps, 200))) for _ in range(60)]
    odd = [None, "", " \n. ", "the", "the the the the the the the"] + ["city hall of new york"] * 40
    return [(["one", "two", None][i % 3], text) for i, text in enumerate(texts + odd)]


@pytest.mark.parametrize("bucket", [collocations.BUCKET_SUFFIXES, 100])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, bucket):
    # Small buckets make frequent words leave the choice of a bucket to the words behind them.
    monkeypatch.setattr(collocations, "BUCKET_SUFFIXES", bucket)
    frame = spark.createDataFrame([(*row, 7) for row in rows], "lang string, text string, rank int")
    got = {tuple(r) for r in collocations.mine_phrases(frame, top=25, min_count=10).collect()}
    assert got == mined(rows, 25, 10) and len(got) > 40


def test_no_texts_give_no_phrases(spark):
    frame = spark.createDataFrame([("one", None), (None, "")], "lang string, text string")
    assert collocations.mine_phrases(frame).count() == collocations.mine_phrases(frame.limit(0)).count() == 0
