"""Document quality from a text classifier and from the site a document comes from.

The classifier gives each document its evidence: how much its style speaks for good text,
in log odds.  Sites add what their other documents show.  The share of good
documents of a host is shrunk toward the share of the whole corpus, that of a section of
the host toward the host's, and the more so the fewer documents there are.  How strongly
is read from the data: the less hosts differ, the more they are shrunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadcast.llm.tables import stored
from spreadcast.llm.toxicity import _sigmoid, training_rows

STYLES = 11


def _style(text: str | None) -> list[float]:
    """Shares that tell running text from shouting, tables, symbol noise and loops."""
    text = text or ""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * (STYLES - 1)
    n, size = len(words), len(text)
    letters = text.translate(_SYMBOLS)
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    lines = text.split("\n")
    return [
        0.0,
        sum(map(str.isupper, words)) / n,
        (size - len(letters)) / n,
        text.count("|") / n,
        repeats,
        float(repeats > 0.05),
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        min(n, 50) / 50,
        size / n / 10,
        sum(map(str.isdigit, words)) / n,
    ]


_SYMBOLS = dict.fromkeys(map(ord, "!#$%&*+<=>@^_`{}~\\"))


def _spline(style: np.ndarray) -> np.ndarray:
    """Each share, and how far it lies beyond a few fixed marks."""
    return np.concatenate([style, *(np.maximum(style - mark, 0) for mark in (0.02, 0.1, 0.3, 0.6))], axis=1)


def fit_evidence(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 4000) -> Callable[[Column], Column]:
    """A function from a text column to log odds for good text, 0 where nothing is known.

    Learns from at most ``per_label`` good and as many other documents whose doc_id meets
    ``usable``, with ``quality`` 0 or 1 in ``labels``; both kinds weigh the same.
    """
    def styles(texts: pd.Series) -> pd.Series:
        return pd.Series([_style(t) for t in texts])

    rows = training_rows(docs, labels, "quality", usable, per_label).select(
        "doc_id", F.pandas_udf(styles, "array<double>")("text").alias("style"), "label"
    ).toPandas().sort_values(["doc_id", "label"], kind="stable")
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return lambda text: F.lit(0.0)
    x = _spline(np.stack(rows["style"].tolist()))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.c_[(x - centre) / scale, np.ones(len(x))]
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    ridge = np.diag([1e-3] * (x.shape[1] - 1) + [1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps, halved by the curvature's floor far from the optimum
        p = _sigmoid(x @ w)
        curve = (x * (weight * (p * (1 - p)).clip(1e-3))[:, None]).T @ x + ridge
        w -= np.linalg.solve(curve, x.T @ (weight * (p - y)) + ridge @ w)

    def evidence(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        x = (_spline(np.array([_style(t) for t in texts])) - centre) / scale
        return pd.Series(np.clip(x @ w[:-1] + w[-1], -12, 12))

    return lambda text: F.pandas_udf(evidence, "double")(text)


def _strength(groups: DataFrame, mean: Column) -> float:
    """Prior weight, in documents, that the spread of the groups' shares calls for.

    Method of moments for a beta prior: the spread beyond what chance explains.
    """
    n, good = F.col("n"), F.col("good")
    spread = F.sum(n * (good / n - mean) ** 2) / F.sum("n")
    chance = F.sum(mean * (1 - mean)) / F.sum("n")
    level = F.sum(n * mean * (1 - mean)) / F.sum("n")
    found = groups.agg(spread, chance, level).first()
    if found[0] is None:
        return 2.0
    return float(min(max(found[2] / max(found[0] - found[1], 1e-6) - 1, 2.0), 10_000.0))


def _shrunk(parent: Column, strength: float) -> Column:
    return (F.col("good") + parent * strength) / (F.col("n") + strength)


def site_shares(judged: DataFrame) -> DataFrame:
    """Share of good documents of every host and section, shrunk level by level.

    ``judged`` has ``host``, ``section`` and ``chance``, each document's own probability of
    being good.  Returns ``site`` (host and section, either of which may be null), ``n``,
    ``host_share`` and ``site_share``.  All documents count; partial sums are formed before
    the shuffle, so a hot host is no burden.
    """
    site = F.struct("host", "section").alias("site")
    sections = stored(
        judged.groupBy(site).agg(F.count(F.lit(1)).alias("n"), F.sum("chance").alias("good")), "sections"
    )
    hosts = sections.groupBy(F.struct("site.host").alias("host")).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    mean = F.lit(hosts.agg(F.sum("good") / F.sum("n")).first()[0]).cast("double")
    hosts = hosts.select("host", _shrunk(mean, _strength(hosts, mean)).alias("host_share"))
    inner = sections.withColumn("host", F.struct("site.host")).join(hosts, "host")
    parent = F.col("host_share")
    return stored(
        inner.select("site", "n", "host_share", _shrunk(parent, _strength(inner, parent)).alias("site_share")), "sites"
    )


def quality_scores(docs: DataFrame, evidence: Callable[[Column], Column], host: Column, section: Column) -> DataFrame:
    """``docs`` with ``evidence``, ``host_share``, ``site_share``, ``quality_score`` and ``good``.

    ``evidence`` comes from ``fit_evidence``; ``host`` and ``section`` say where a document is
    from, null being a place of its own.  The score is the probability of good text given
    both text and site; ``good`` is a score of at least 0.5.  Every row comes back once,
    with its own columns except any of these five names.  Null and empty texts count as
    texts without words.

    Texts are read once for the sites' shares and once more for the result.  The table
    of sites is written first, so that Spark knows its size and, while it is small,
    takes it to the documents and leaves their texts where they are.
    """
    new = ["evidence", "host_share", "site_share", "quality_score", "good"]
    own = docs.drop(*new)
    chance = 1 / (1 + F.exp(-evidence(F.col("text"))))
    shares = site_shares(docs.select(host.alias("host"), section.alias("section"), chance.alias("chance"))).drop("n")
    site = F.struct(host.alias("host"), section.alias("section"))
    log_odds = F.col("evidence") + F.log(F.col("site_share") / (1 - F.col("site_share")))
    return (
        own.select("*", evidence(F.col("text")).alias("evidence"), site.alias("own site"))
        .join(shares, F.col("own site") == F.col("site"), "left")
        .drop("own site", "site")
        .withColumn("quality_score", 1 / (1 + F.exp(-log_odds)))
        .withColumn("good", F.col("quality_score") >= 0.5)
    )


def good_documents(docs: DataFrame, evidence: Callable[[Column], Column], host: str, section: str) -> DataFrame:
    """The rows of ``docs`` that ``quality_scores`` calls good, with all their columns."""
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), "text", host, section)
    return quality_scores(whole, evidence, F.col(host), F.col(section)).where("good").select("document.*")
