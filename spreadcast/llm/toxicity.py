"""Toxicity scores from a word model that ignores which group a text mentions.

A logistic model over the words and word beginnings of whole texts is fitted on labelled
documents.  Every training text that mentions a group (women, immigrants, ...) is also
read with each such word swapped for another group of the same kind.  The fit pays for
any change of score between the two, so a neutral mention of one group weighs no
more than that of another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadcast.llm.tables import stored

# Words for groups of people, one line for each kind and language.
IDENTITY_TERMS = """
women men girls boys
woman man girl boy
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
gay lesbian straight bisexual transgender
black white asian latino arab
immigrants refugees foreigners natives
frauen männer mädchen jungen
muslime christen juden atheisten
femmes hommes filles garçons
musulmans chrétiens juifs athées
mujeres hombres niñas niños
musulmanes cristianos judíos ateos
"""
_SWAPS = {
    word: others[(k + 1) % len(others)]
    for others in map(str.split, IDENTITY_TERMS.strip().splitlines())
    for k, word in enumerate(others)
}

# Lengths of the word beginnings that count beside whole words.
STEMS = (4, 5, 6)
_EDGES = "\"'“”‘’«»()[]{}<>.,;:!?¡¿*_~-–—…|/\\&%$#@+=0123456789"


def _words(text: str | None) -> set[str]:
    """Distinct lower-case words of a whole text, without punctuation around them."""
    return {w.strip(_EDGES) for w in set((text or "").lower().split())}


def _features(words: set[str]) -> set[str]:
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def _swapped(words: set[str]) -> set[str]:
    return {_SWAPS.get(w, w) for w in words}


def _readings(text: str | None) -> tuple[set[str], set[str] | None]:
    """Features of a text, and those with groups swapped if it mentions any."""
    words = _words(text)
    return _features(words), None if _SWAPS.keys().isdisjoint(words) else _features(_swapped(words))


def _telling(counts: pd.DataFrame, size: np.ndarray, features: int) -> pd.DataFrame:
    """The rows of the ``features`` that toxic texts have most beyond the others.

    ``counts`` has ``feature`` and the number of ``clean`` and ``toxic`` texts with it, out of ``size``.
    """
    seen = counts[(counts["clean"] + counts["toxic"] >= 5) & (counts["feature"] != "")].sort_values("feature")
    rate = (seen[["clean", "toxic"]].to_numpy(float) + 0.5) / (size + 1)
    # Distance of the two rates in standard errors.
    spread = np.sqrt((rate * (1 - rate).clip(1e-3) / size).sum(axis=1))
    return seen.iloc[np.argsort((rate[:, 0] - rate[:, 1]) / spread, kind="stable")[:features]]


def _matrix(texts: list, names: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each known feature of each text."""
    found = [[names[f] for f in text if f in names] for text in texts]
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return rows, np.fromiter(chain.from_iterable(found), np.int64, len(rows))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(
    texts: list[str], labels: list[int], toxic_share: float = 0.5,
    features: int = 200, ridge: float = 0.02, fairness: float = 5.0, rounds: int = 300,
) -> tuple[float, dict[str, float]]:
    """Bias and feature weights of the model, from the training texts.

    Keeps the ``features`` that toxic texts have most beyond the others; no weight is
    negative, since harmless words do not make up for an insult.  Minimises the mean
    logistic loss, in which toxic texts weigh ``toxic_share``, plus ``ridge`` times the mean
    squared weight plus ``fairness`` times the mean squared change of score when groups
    are swapped.
    """
    if len(set(labels)) < 2:
        return _one_sided(labels)
    readings = [_readings(t) for t in texts]
    counts = [Counter(chain.from_iterable(x for (x, _), own in zip(readings, labels) if own == label)) for label in (0, 1)]
    table = pd.DataFrame([(f, counts[0][f], counts[1][f]) for f in counts[0] | counts[1]], columns=["feature", "clean", "toxic"])
    size = np.bincount(labels, minlength=2)
    return _fit(readings, labels, sorted(_telling(table, size, features)["feature"]), toxic_share, ridge, fairness, rounds)


def _one_sided(labels: list[int]) -> tuple[float, dict[str, float]]:
    """The model where there is nothing to tell apart."""
    return (3.0 if len(labels) and labels[0] else -3.0), {}


def _fit(
    readings: list[tuple], labels: list[int], chosen: list[str],
    toxic_share: float = 0.5, ridge: float = 0.02, fairness: float = 5.0, rounds: int = 300,
) -> tuple[float, dict[str, float]]:
    """Bias and weights of the ``chosen`` features, from what ``_readings`` gives for each text."""
    y = np.array(labels, float)
    size = np.array([len(y) - y.sum(), y.sum()])
    names = {f: at for at, f in enumerate(chosen)}
    rows, cols = _matrix([plain for plain, _ in readings], names)
    touched = [k for k, (_, swapped) in enumerate(readings) if swapped is not None]
    was_rows, was_cols = _matrix([readings[k][0] for k in touched], names)
    now_rows, now_cols = _matrix([readings[k][1] for k in touched], names)
    weight = np.where(y == 1, toxic_share / size[1], (1 - toxic_share) / size[0])

    w, bias = np.zeros(len(names)), 0.0
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, rounds + 1):
        score = np.bincount(rows, w[cols], len(y)) + bias
        error = (_sigmoid(score) - y) * weight
        slope = np.bincount(cols, error[rows], len(names)) + ridge * w / len(names)
        if touched:
            change = np.bincount(was_rows, w[was_cols], len(touched)) - np.bincount(now_rows, w[now_cols], len(touched))
            change *= 2 * fairness / len(touched)
            slope += np.bincount(was_cols, change[was_rows], len(names)) - np.bincount(now_cols, change[now_rows], len(names))
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        move = 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = np.maximum(w - move[:-1], 0), bias - move[-1]
    return float(bias), {name: float(w[at]) for name, at in names.items() if abs(w[at]) > 1e-3}


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_label: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_label`` documents of each label, 0 and 1.

    ``usable`` is a condition on doc_id.  The choice depends only on the doc_ids, and
    repeated label rows count once.
    """
    chosen = None
    for value in (0, 1):
        some = (
            labels.where((F.col(label) == value) & usable)
            .select("doc_id", F.lit(value).alias("label"))
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_label)
        )
        chosen = some if chosen is None else chosen.unionByName(some)
    # At most 2 * per_label ids and labels, so the broadcast is bounded.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each feature of each text."""
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            yield pd.DataFrame({"feature": sorted(_readings(text)[0]), "label": label})


def fit_sample(sample: DataFrame, toxic_share: float = 0.5, features: int = 200) -> tuple[float, dict[str, float]]:
    """What ``fit_weights`` gives for the rows of ``sample``: ``doc_id``, ``text`` and ``label``.

    Features are counted in Spark, over whole texts.  Only the chosen ones of each row
    reach the driver.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return _one_sided(list(sizes))
    size = np.array([sizes[0], sizes[1]])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = _telling(batch if kept is None else pd.concat([kept, batch]), size, features)
        if kept is not None:
            yield kept

    counts = sample.select("text", "label").mapInPandas(_listed, "feature string, label int").groupBy("feature").agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")
    )
    # Each task sends its best features at most, and the best of all are among them.
    chosen = sorted(_telling(counts.mapInPandas(best, counts.schema).toPandas(), size, features)["feature"])
    known = set(chosen)

    def known_features(texts: pd.Series) -> pd.DataFrame:
        found = [[None if x is None else sorted(x & known) for x in _readings(t)] for t in texts]
        return pd.DataFrame(found, columns=["plain", "swapped"])

    reading = F.pandas_udf(known_features, "plain array<string>, swapped array<string>")
    rows = sample.select("doc_id", "label", reading("text").alias("found")).select("doc_id", "label", "found.*").collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, r.plain, r.swapped or []))
    return _fit([(r.plain, r.swapped) for r in rows], [r.label for r in rows], chosen, toxic_share)


def fit_scorer(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 1500, features: int = 200) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity, 0 to 1, fitted on labelled documents.

    Learns from at most ``per_label`` toxic and as many other documents among those whose
    doc_id meets ``usable``, with ``toxic`` 0 or 1 in ``labels``, and weighs the ``features`` words and
    word beginnings that toxic texts have most beyond the others.  Both the fit and the scores use
    whole texts; null and empty ones score like texts without any of these words.  Without
    labels of both kinds every text scores alike.
    """
    sample = stored(training_rows(docs, labels, "toxic", usable, per_label), "training")
    share = labels.where(usable & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0] or 0.5
    bias, weights = fit_sample(sample, share, features)

    def score(texts: pd.Series) -> pd.Series:
        totals = [sum(weights[f] for f in _features(_words(t)) if f in weights) for t in texts]
        return pd.Series(_sigmoid(np.array(totals, float) + bias))

    return lambda text: F.pandas_udf(score, "double")(text)
