"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule names a host and the start of a path, like ``example.net/en/``: it fits
the host, all its subdomains, and paths that start so; ``*`` stands for any
characters within a path.  Running every rule's regular expression on every
URL would cost rules x URLs.  Instead, each rule is filed under the one of its
literal tokens that the fewest URLs contain, each URL looks its own tokens up,
and only the rules found that way run their expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
SITE_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(text, "[^A-Za-z0-9]+")), "")


def _rule_index(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(token, rule, verdict, pattern): every rule once, under its rarest token ('' if it has none)."""
    # A literal token ends at a mark, so the open end of a rule is none, nor is what touches a *.
    literal = F.regexp_replace("rule", r"[A-Za-z0-9]*\*[A-Za-z0-9]*|[A-Za-z0-9]+\z", "*")
    escaped = F.regexp_replace("rule", r"([^A-Za-z0-9/*])", r"\\$1")
    pattern = F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), F.regexp_replace(escaped, r"\*", ".*"))
    rules = rules.filter("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    tokens = rules.select("rule", "verdict", pattern.alias("pattern"), F.explode_outer(_tokens(literal)).alias("token"))
    counted = tokens.join(frequencies, "token", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return counted.groupBy("rule", "verdict", "pattern").agg(
        F.coalesce(F.min_by("token", F.struct("n", "token")), F.lit("")).alias("token")
    )


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """(url, host, path, rule, verdict) of every distinct value of ``urls.url``.

    ``rules`` has the columns ``rule`` and ``verdict``.  The longest fitting
    rule decides, of equally long ones the first in code-point order; without
    one, ``rule`` is null and the verdict ``default``.  A rule given twice with
    different verdicts keeps the first in alphabetical order, and null rules
    are ignored.  A null URL, or one without ``://``, has an empty host and path
    and fits no rule.
    """
    parts = urls.select("url").distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    address = F.concat("host", "path")
    tokens = parts.select("url", address.alias("address"), F.explode(F.array_append(_tokens(address), "")).alias("token"))
    frequencies = tokens.groupBy("token").agg(F.count("*").alias("n"))
    found = tokens.join(_rule_index(rules, frequencies), "token").filter(F.expr("address != '' and address rlike pattern"))
    order = F.struct(-F.length("rule"), "rule")
    judged = found.groupBy("url").agg(F.min_by(F.struct("rule", "verdict"), order).alias("judged"))
    judged = judged.select(F.col("url").alias("judged_url"), "judged")
    return parts.join(judged, F.col("url") == F.col("judged_url"), "left").select(
        "url", "host", "path", F.col("judged.rule").alias("rule"), F.coalesce("judged.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page with its URL's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    listed = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in SITE_RULES])
    rules = spark.range(1).select(F.inline(listed))
    judged = judge_urls(pages, rules).withColumnRenamed("url", "judged_url")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged_url")), "left").select("page_id", "host", "path", "rule", "verdict")
