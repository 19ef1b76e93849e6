"""Allow and block rules for URLs, found through their rarest literal token.

A rule such as ``example.org/en/1`` fits a host, all of its subdomains and
every path that begins as the rule's does. Each rule is a regular expression,
filed under the one of its whole host labels and path segments that the URLs
hold least often. A URL fetches the rules filed under its own tokens, and only
those expressions are run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``text`` is a host, a slash and the beginning of a path."""

    text: str
    verdict: str

    @property
    def pattern(self) -> str:
        return r"^([^/]*\.)?" + re.escape(self.text)

    @property
    def tokens(self) -> list[str]:
        """Host labels, and path segments that end in a slash."""
        host, _, path = self.text.partition("/")
        return [f".{x}" for x in host.split(".")] + [f"/{x}" for x in path.split("/")[:-1]]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = ALLOW) -> DataFrame:
    """The longest rule that fits each page's ``url``, and its verdict.

    Returns ``page_id, host, path, rule, verdict`` for every row. A URL that no
    rule fits, a null one and one without ``://`` get a null rule and the
    ``default`` verdict. ``rules`` is held by the caller, so its tables are small
    enough to broadcast.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    tokens = F.array_distinct(F.concat(
        F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("."), x)),
        F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("/"), x))))
    by_token = urls.select("host", "path", F.explode(tokens).alias("token"))

    literal = spark.createDataFrame(sorted({(t,) for r in rules for t in r.tokens}), "token string")
    uses = {r["token"]: r["count"] for r in by_token.join(F.broadcast(literal), "token").groupBy("token").count().collect()}
    filed = spark.createDataFrame(
        [(min(r.tokens, key=lambda t: (uses.get(t, 0), t)), r.pattern, r.text, r.verdict) for r in rules],
        "token string, pattern string, rule string, verdict string")

    fitting = by_token.join(F.broadcast(filed), "token").where(F.expr("concat(host, path) rlike pattern"))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict"))
    found = fitting.groupBy("host", "path").agg(best.alias("best"))
    return urls.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
