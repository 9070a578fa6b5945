"""Quality measures and proven cutoffs against plain versions, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import quality_rules


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_ones(spark):
    draw = np.random.default_rng(9)
    texts = [None, "", " \n\t", "é漢🎉 #", "a b c d e f g h", "a " * 9, "a\n\n\na\r\na\n b", "x" * 3000]
    texts += ["".join(w + g for w, g in zip(draw.choice(list("ab#"), n), draw.choice([" ", "\n", "  ", "\x0b"], n))) for n in (20, 50, 400)]
    texts += [" ".join(["one two three four five six seven eight nine"] * 2 + [str(i)] + ["ten"] * i) for i in range(12)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules.measured(F.col("text")).alias("m")).collect()
    assert [tuple(r["m"]) for r in rows] == [measures(r["text"]) for r in rows]


def test_allowed_losses_equal_the_summed_binomial(spark):
    def most(n, share, error):
        total, found = 0.0, -1
        for k in range(n + 1):
            total += math.comb(n, k) * share**k * (1 - share) ** (n - k)
            if total > error:
                return found
            found = k
        return found

    sizes = spark.createDataFrame([(n,) for n in (0, 1, 20, 150, 400, 900)], "n long")
    got = sizes.select("n", quality_rules.most_losses(F.col("n"), 0.05, F.lit(0.01)).alias("k")).collect()
    assert [r["k"] for r in got] == [most(r["n"], 0.05, 0.01) for r in got]


def test_cutoffs_need_proof_in_each_stratum(spark):
    # Made-up texts: bad ones have many symbols. Only "much" has enough good ones to prove a cutoff.
    def text(i, end):
        return " ".join(f"word{i}{n}{end}" for n in range(30))

    kinds = [("much", "", 1, 900), ("much", "##", 0, 50), ("little", "", 1, 30), ("little", "##", 0, 5), (None, "##", None, 3)]
    rows = [(lang, text(i, end), quality) for lang, end, quality, n in kinds for i in range(n)] + [(None, None, 1), ("much", "too short", 1)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string, quality int")
    docs = frame.drop("quality").withColumn("cutoffs", F.lit(1))
    got = quality_rules.judge_quality(docs, frame.select("doc_id", "quality")).collect()
    assert len(got) == len(rows)
    for r in got:
        lang, own, _ = rows[r["doc_id"]]
        assert r["base_failed"] == (r["n_words"] < 20)
        assert r["kept"] == (not r["base_failed"] and not (lang == "much" and "#" in own))
    assert quality_rules.judge_quality(docs.limit(0), frame.select("doc_id", "quality")).count() == 0
