"""Allow and block lists for URLs, matched by a trie.

A rule is a host and a path prefix, written together as in
``example.org/en/``. It covers the host with all its subdomains and every path
that starts with its path. The trie's first levels are host labels from the
top-level domain down, the next ones the rule's path segments; the rule that
reaches deepest wins, whether it allows or blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import workspace

ALLOW, BLOCK = "allow", "block"

#: Characters of rules that are broadcast to every task at most; longer lists are refused.
MAX_RULE_CHARS = 64_000_000

#: The rules that the page filter applies.
PAGE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)



class RuleTrie:
    """Finds the longest rule for a host and path."""

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.root: dict = {"hosts": {}, "paths": {}}
        size = 0
        for verdict, rule in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"{rule}: a verdict is {ALLOW} or {BLOCK}, not {verdict}")
            if (size := size + len(rule)) > MAX_RULE_CHARS:
                raise ValueError(f"the rules have more than {MAX_RULE_CHARS} characters")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node["hosts"].setdefault(label, {"hosts": {}, "paths": {}})
            *whole, last = (slash + path).split("/")
            below = node["paths"]
            for segment in whole:
                below = below.setdefault("next", {}).setdefault(segment, {})
            # The last segment may go on in the URL: /en/1 covers /en/12.
            known = below.setdefault("ends", {}).setdefault(last, (verdict, rule))
            below["longest"] = max(below.get("longest", 0), len(last))
            if known[0] != verdict:
                raise ValueError(f"{rule}: both allowed and blocked")

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The verdict and text of the longest rule; None if no rule covers the URL."""
        segments, node, best = path.split("/"), self.root, None
        for label in reversed(host.split(".")):
            node = node["hosts"].get(label)
            if node is None:
                break
            best = self._deepest(node["paths"], segments) or best
        return best

    @staticmethod
    def _deepest(below: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            if ends := below.get("ends"):
                for n in range(min(len(segment), below["longest"]), -1, -1):
                    if segment[:n] in ends:
                        best = ends[segment[:n]]
                        break
            below = below.get("next", {}).get(segment)
            if below is None:
                break
        return best


def url_host(url: F.Column) -> F.Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """The longest matching rule of every URL and its verdict.

    Returns the id, ``host``, ``path``, ``rule`` (null where none matches) and
    ``verdict`` (then ``otherwise``). A null URL, an empty one and one without
    ``://`` have an empty host and path and match no rule. Repeated rows stay;
    other columns of ``pages`` are ignored. Rules that allow and block the
    same thing are refused.
    """
    spark = pages.sparkSession
    workspace.ship_library(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("verdict string, rule string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        find = trie.value.find
        return pd.DataFrame([find(h, p) or (otherwise, None) for h, p in zip(host, path)], columns=["verdict", "rule"])

    url = F.col(url_column)
    parts = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    found = parts.withColumn("found", judged("host", "path"))
    return found.select(id_column, "host", "path", "found.rule", "found.verdict")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of ``pages`` by the page rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)
