"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A URL stands for a set of expressions: its host and every parent domain, each with
the beginnings of its path. Rules are hashed the same way. Expressions and rules are
joined on the first 32 bits of their SHA-256, which keeps the exchanged key small;
the whole digest then confirms a match. Each address is judged once, however many
pages share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.substring_index(_after_scheme(url), "/", 1)
    host = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    rest = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    slash = F.instr(rest, "/")
    return F.when(slash > 0, F.substring(rest, slash, F.length(rest))).otherwise("")


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _hashed(frame: DataFrame) -> DataFrame:
    digest = F.sha2(F.concat("rule_host", "rule_path").cast("binary"), 256)
    return frame.withColumn("digest", digest).withColumn("prefix", F.conv(F.left("digest", F.lit(8)), 16, 10).cast("long"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``pages`` needs ``url``; columns of the added names are replaced, others pass
    through. ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host
    and all subdomains where the URL's path starts with the rule's path. The
    longest rule wins, then the one with the longer host, then ``block``. Where no
    rule fits, ``rule`` is null and the verdict is ``default``. A URL that is null
    or has no ``://`` has an empty host and path. Rules without host, path or
    verdict fit nothing. Repeated pages are judged alike.
    """
    new = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*new).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    usable = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    hashed = _hashed(usable.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"))
    # Path beginnings are only needed at lengths that rules have: a short list.
    lengths = [r[0] for r in usable.select(F.length("path")).distinct().collect()]
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.lit(n) for n in lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    addresses = pages.select("host", "path").distinct()
    expressions = _hashed(
        addresses.withColumn("rule_host", F.explode(suffixes)).withColumn("n", F.explode(starts))
        .withColumn("rule_path", F.substring(F.col("path"), F.lit(1), F.col("n"))).drop("n"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max_by(F.struct(rule.alias("rule"), "verdict"),
                    F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == "block"))
    judged = (expressions.join(hashed.select("prefix", F.col("digest").alias("rule_digest"), "verdict"), "prefix")
              .where("digest = rule_digest").groupBy("host", "path").agg(best.alias("best")))
    return (pages.join(judged, ["host", "path"], "left")
            .select(*[c for c in pages.columns if c not in new], "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
