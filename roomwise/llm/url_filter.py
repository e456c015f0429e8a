"""Allowing and blocking URLs by host and path rules.

A rule fits its host and all subdomains, for paths that start with its path. Each URL is
expanded into the host suffixes and path prefixes that a rule could have. These meet the
rules by an equi-join on a short prefix of their digest; full digests confirm the match,
and of the rules that fit, the longest decides. The number of rules does not matter to
the expansion, only how many different lengths they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import read_table

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
# Hex digits of a digest that the join compares first.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path without query or fragment; both empty without ``://`` or if null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table of host, path and verdict (allow or block)."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """page_id, url, host, path, rule (host and path; null if none fits) and verdict of every page.

    Of the rules that fit, the one with the longest host and path decides, then the one with
    the longer host; of equal rules, block. Repeated pages are judged each. A null URL has an
    empty host, which no rule fits.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rules = rules.dropna().select(
        F.sha2(F.concat("host", F.lit("\n"), "path"), 256).alias("digest"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        "verdict",
    )
    lengths = rules.select("labels", "path_length").distinct().groupBy()
    lengths = lengths.agg(F.collect_set(F.struct("labels", "path_length"))).scalar()
    expanded = (
        pages.select("host", "path")
        .distinct()
        .withColumn("parts", F.split("host", r"\."))
        .withColumn("lengths", F.explode(lengths))
        .filter((F.size("parts") >= F.col("lengths.labels")) & (F.length("path") >= F.col("lengths.path_length")))
        .select(
            "host",
            "path",
            F.sha2(
                F.concat(
                    F.expr("array_join(slice(parts, -lengths.labels, lengths.labels), '.')"),
                    F.lit("\n"),
                    F.expr("left(path, lengths.path_length)"),
                ),
                256,
            ).alias("found"),
        )
    )
    short = F.substring("found", 1, SHORT) == F.substring("digest", 1, SHORT)
    decided = (
        expanded.join(rules, short & (F.col("found") == F.col("digest")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return pages.join(decided, ["host", "path"], "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Which pages of the crawl the standing rules allow."""
    return judge_urls(read_table(spark, source, "pages"), rule_table(spark, RULES)).drop("url")
