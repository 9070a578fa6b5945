"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule compares one measure of a text with a cutoff. The cutoffs come from
labelled documents: one may be used only if an exact binomial test shows that
it rejects at most an agreed share of the good documents of a stratum. All
tests of all strata together err with a probability of ``ERROR`` at most
(Bonferroni's correction). A stratum with too few labelled documents to prove
anything keeps everything. Of the proven cutoffs, the one that rejects most bad
documents is taken.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans import workspace

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8  # words
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: A rule rejects a text when one measure divided by another exceeds a cutoff; cutoffs from lenient to strict.
RULES = {
    "symbols": ("n_symbols", "word_chars", (0.3, 0.2, 0.1, 0.05, 0.03)),
    "repeated lines": ("n_dup_lines", "n_words", (0.2, 0.1, 0.05, 0.03)),
    "repeated passages": ("n_repeat_words", "n_words", (0.25, 0.2, 0.15, 0.1)),
    "long words": ("word_chars", "n_words", (12.0, 10.0, 9.0, 8.0, 7.0)),
    "short words": ("n_words", "word_chars", (0.5, 0.4, 0.35, 0.3)),
}
MAX_LOSS = 0.05  # of the good documents of a stratum, by all rules together
ERROR = 0.05  # chance that any stratum loses more


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows that are found twice or more.

    Windows are compared by hash. Only a text with a repeated one has them
    sorted, so that equal ones are neighbours; no step grows faster than that.
    """
    def covered(windows: Column) -> Column:
        def starts(found: Column) -> Column:
            again = F.filter(found, lambda w, i: (F.get(found, i - 1)["hash"] == w["hash"]) | (F.get(found, i + 1)["hash"] == w["hash"]))
            return F.sort_array(F.transform(again, lambda w: w["at"]))

        pairs = F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
        lengths = _let(_let(F.sort_array(pairs), starts), lambda own: F.transform(
            own, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(own, i + 1) - at, F.lit(WINDOW)))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _sum(lengths)).otherwise(0)

    # Hashes of one word each, then of two, four and eight; the last few windows, which the text's end cuts, are dropped.
    def doubled(hashes: Column, words_each: int) -> Column:
        return _let(hashes, lambda own: F.transform(own, lambda h, i: F.xxhash64(h, F.get(own, i + words_each))))

    windows = doubled(doubled(doubled(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    windows = F.slice(windows, F.lit(1), F.size(words) - WINDOW + 1)
    return F.when(F.size(words) >= WINDOW, _let(windows, covered)).otherwise(0)


def measured(text: Column) -> Column:
    """A struct of a text's measures; null counts as empty, and a text without words has zeros."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(F.array_remove(F.split(text, WHITE), ""), lambda words: F.struct(*(column.cast("long").alias(name) for name, column in zip(MEASURES, (
        F.size(words), F.length(F.array_join(words, "")), F.regexp_count(text, F.lit(SYMBOL)),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))), _repeated_words(words))))))


def _exceeds(measures: str, rule: str, cutoff: Column) -> Column:
    part, whole, _ = RULES[rule]
    return F.coalesce(F.col(f"{measures}.{part}") > cutoff * F.col(f"{measures}.{whole}"), F.lit(False))


def most_losses(good: Column, share: float, error: Column) -> Column:
    """The most of ``good`` documents that may be rejected as proof that fewer than ``share`` are lost; -1 if nothing proves it.

    It is the largest k for which a binomial variable of that share is at most
    k with a probability of ``error`` or less: the exact upper bound of
    Clopper and Pearson. Probabilities are summed as logarithms.
    """
    def add(state: Column, k: Column) -> Column:
        step = F.when(k == 0, good * math.log1p(-share)).otherwise(
            state["term"] + F.log((good - k + 1) / F.greatest(k, F.lit(1))) + math.log(share / (1 - share)))
        larger = F.greatest(state["sum"], step)
        total = F.when(k == 0, step).otherwise(larger + F.log(F.exp(state["sum"] - larger) + F.exp(step - larger)))
        return _let(F.struct(step.alias("term"), total.alias("sum")), lambda new: F.struct(
            new["term"].alias("term"), new["sum"].alias("sum"), F.when(new["sum"] <= F.log(error), k).otherwise(state["most"]).alias("most")))

    start = F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("most"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(good * share)), start, add, lambda state: state["most"])


def proven_cutoffs(labelled: DataFrame, max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """A map of rules to cutoffs for each ``stratum``, from rows of ``stratum``, ``measures`` and ``good``.

    The rules share the allowed loss. A rule without a proven cutoff, or whose
    proven ones reject no bad document, is left out of the map.
    """
    tests = [(rule, cutoff) for rule, (_, _, cutoffs) in RULES.items() for cutoff in cutoffs]
    tried = F.array(*(F.struct(
        F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
        F.count_if(F.col("good") & _exceeds("measures", rule, F.lit(cutoff))).alias("lost"),
        F.count_if(~F.col("good") & _exceeds("measures", rule, F.lit(cutoff))).alias("caught")) for rule, cutoff in tests))
    strata = labelled.groupBy("stratum").agg(F.count_if("good").alias("n_good"), tried.alias("tried"))
    all_tests = F.count("*").over(Window.partitionBy()) * len(tests)  # one row for each stratum
    strata = strata.withColumn("most", most_losses(F.col("n_good"), max_loss / len(RULES), error / all_tests))
    found = strata.select("stratum", "most", F.inline("tried")).where("lost <= most and caught > 0")
    best = found.groupBy("stratum", "rule").agg(F.max(F.struct("caught", -F.col("lost"), "cutoff")).alias("best"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "best.cutoff"))).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``.

    Base rules need no labels: fewer than 20 words, or over 30 % of the words
    in repeated passages. ``labels`` has 1 for good and 0 for bad documents;
    those that pass the base rules choose the cutoffs of all other rules. A
    null label teaches nothing, and null strata are one stratum. Repeated rows
    are all returned; a null text fails as one without words. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = workspace.new_run_folder(spark, "quality-rules")
    # Texts are read once; what follows works on a narrow table.
    docs.select(F.col(id_column).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(stratum_column).cast("string")), F.lit("")).alias("stratum"),
                measured(F.col(text_column)).alias("measures")).write.parquet(f"{folder}/measured")
    found = spark.read.parquet(f"{folder}/measured").withColumn(
        "base_failed", F.expr("measures.n_words < 20 or 100 * measures.n_repeat_words > 30 * measures.n_words"))
    marks = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good"))
    proven_cutoffs(found.where("not base_failed").join(marks, "id"), max_loss, error).write.parquet(f"{folder}/cutoffs")
    judged = found.join(spark.read.parquet(f"{folder}/cutoffs"), "stratum", "left")
    rejected = reduce(Column.__or__, (_exceeds("measures", rule, F.col("cutoffs")[rule]) for rule in RULES))
    return judged.select(F.col("id").alias(id_column), "measures.*", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``documents`` by cutoffs that their quality labels prove for each language."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
