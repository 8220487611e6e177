"""Allow and block rules for URLs, found through their rarest literal token.

A rule is a host, with all its subdomains, and the beginning of a path.  Its regular
expression decides, but is only tried on URLs that contain the rule's rarest token:
a host label or whole path segment that every fitting URL must have.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_TYPE = "rule string, verdict string, pattern string, tokens array<string>"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def compiled_rule(rule: str, verdict: str) -> tuple[str, str, str, list[str]]:
    """A rule such as ``example.org/en/1`` as text, verdict, pattern and required tokens.

    The last path segment is open-ended unless a slash closes it, so it is no token then.
    """
    host, _, path = rule.partition("/")
    host = host.lower()
    segments = path.split("/")[:-1]
    tokens = [f".{label}" for label in host.split(".") if label] + [f"/{part}" for part in segments if part]
    pattern = rf"(?s)^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"
    return rule, verdict, pattern, sorted(set(tokens))


def _tokens(host: Column, path: Column) -> Column:
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    parts = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, parts))


def judged_urls(urls: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` are pairs of rule and verdict; of rules of equal length the one that sorts
    last wins.  Where none fits, and for URLs that are null or lack ``://``, the rule is
    null and the verdict ``otherwise``.  Every row of ``urls`` comes back once, with its own
    columns except any of these four names.

    Each distinct URL is judged once.  How rare a token is comes from all URLs given.
    """
    spark = urls.sparkSession
    table = spark.createDataFrame([compiled_rule(*r) for r in rules], RULE_TYPE)
    distinct = urls.select("url").where("url is not null").distinct()
    parts = distinct.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    seen = parts.select("url", "host", "path", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
    needed = table.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    counts = seen.join(needed.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    # A token that no URL has would make its rule unreachable, which is right: it fits none.
    index = (
        needed.join(counts, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )
    best = (
        seen.join(index, "token")
        .where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    own = urls.drop("host", "path", "rule", "verdict")
    return own.join(best, "url", "left").select(
        *own.columns,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )
