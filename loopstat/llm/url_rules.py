"""Allow and block rules for urls, matched through a trie over reversed host labels and path segments.

A rule names a host and the start of a path, as ``example.org/news/``. It fits
the host, its subdomains and every path that begins with its own. Of several
fitting rules the one with the most host labels wins, then the one with the
longest path. A url that no rule fits gets the default verdict.

The trie is broadcast, so its size is checked first. Longer rule lists are
joined as a table instead, with the same results.

Odd input: a null url, or one without ``://``, has an empty host and path and
no rule. Repeated rows are all judged. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstat.llm.tables import schema

#: Rules as (verdict, host and path).
Rule = tuple[str, str]
MAX_TRIE_CHARS = 20_000_000
FOUND = schema("rule string, verdict string")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a url; empty where there is none."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, parts, 2))


class Trie:
    """Rules by reversed host label, then by path segment; an unfinished last segment is kept at its parent."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, rest = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            node.setdefault("starts", {})[rest] = (rule, verdict)
            node.setdefault("sizes", set()).add(len(rest))

    def match(self, host: str, path: str) -> tuple[str, str] | tuple[None, None]:
        best, node = (None, None), self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._match_path(node, segments) or best
        return best

    @staticmethod
    def _match_path(node: dict | None, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for i, segment in enumerate(segments):
            starts = node.get("starts")
            if starts:
                fitting = [s for n in node["sizes"] if (s := segment[:n]) in starts and len(s) == n]
                best = starts[max(fitting, key=len)] if fitting else best
            node = node.get(("path", segment)) if i < len(segments) - 1 else None
            if node is None:
                break
        return best


def _by_trie(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    trie = urls.sparkSession.sparkContext.broadcast(Trie(rules))

    @F.arrow_udf(FOUND)
    def find(host: pa.Array, path: pa.Array) -> pa.Array:
        found = [trie.value.match(h, p) for h, p in zip(host.to_pylist(), path.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], names=FOUND.names)

    return urls.withColumn("found", find("host", "path"))


def _by_join(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Join each distinct host and path with the rules on every host ending and every path length that rules have."""
    table = urls.sparkSession.createDataFrame(
        [(h.lower(), s + p, r, v) for v, r in dict((r, (v, r)) for v, r in rules).values() for h, s, p in [r.partition("/")]],
        "rule_host string, rule_path string, rule string, verdict string")
    lengths = F.array(*[F.lit(n) for n in sorted({len(r) - len(r.partition("/")[0]) for _, r in rules})])
    labels = F.split("host", r"\.")
    keys = (urls.select("host", "path").distinct()
            .withColumn("n", F.explode(F.sequence(F.lit(1), F.size(labels))))
            .withColumn("rule_host", F.array_join(F.slice(labels, -F.col("n"), F.col("n")), "."))
            .withColumn("length", F.explode(F.filter(lengths, lambda x: x <= F.length("path"))))
            .withColumn("rule_path", F.substring("path", F.lit(1), F.col("length"))))
    best = keys.join(table, ["rule_host", "rule_path"]).groupBy(F.col("host").alias("h"), F.col("path").alias("p")).agg(
        F.max_by(F.struct("rule", "verdict"), F.struct("n", "length")).alias("found"))
    return urls.join(best, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left").drop("h", "p")


def judge(pages: DataFrame, rules: list[Rule], default: str = "allow", page_id: str = "page_id", url: str = "url",
          max_trie_chars: int = MAX_TRIE_CHARS) -> DataFrame:
    """Per page: id, ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``."""
    host, path = host_and_path(F.col(url))
    urls = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    small = sum(len(r) for _, r in rules) <= max_trie_chars
    found = _by_trie(urls, rules) if small else _by_join(urls, rules)
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
