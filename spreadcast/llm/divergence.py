"""Audit of how far the word use of each source departs from its language and other sources.

Every source of a language gives each term that the language keeps a share, smoothed so that
terms it lacks count too.  Two shares ``p`` and ``q``, in billionths, differ by (p - q)² / q.

The terms that set a source apart most are those with a high count in it and a low one in the
language.  A term with at least as high a count, at most as low a total and an earlier
spelling always ranks before another: it dominates it.  So each partition keeps only the
terms that fewer than k others dominate, its skyband, and the first k of all terms
are among them.  Merged skybands are small, and only they are ranked by exact values.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadcast.llm.tables import stored

# Letters: A-Z become lower case, other ASCII characters but a-z are blanks.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

GROUP = ["lang", "source"]


def _plain(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` with strings as Python objects, which Spark takes in any number of chunks."""
    return rows.astype({name: object for name in (*GROUP, "term")})


def _strings(terms: list[bytes]) -> pa.Array:
    """UTF-8 texts as an array of strings, with a replacement character for bytes that are none."""
    try:
        return pa.array(terms, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in terms], pa.string())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term, and texts with it, for the texts of a task in parts of bounded size."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}
    held = 0

    def taken() -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, texts) in counts.items():
            group = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in (lang, source)]
            # Both counters met their terms in the same order.
            numbers = [pa.array(list(c.values()), pa.int64()) for c in (terms, texts)]
            yield pa.RecordBatch.from_arrays([*group, _strings(list(terms)), *numbers], [*GROUP, "term", "n", "texts"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.translate(_LETTERS).split()
            terms, texts = counts.setdefault((lang, source), (Counter(), Counter()))
            held -= len(terms)
            terms.update(words)
            texts.update(dict.fromkeys(words).keys())
            held += len(terms)
            if held > 300_000:
                yield from taken()
                held = 0
    yield from taken()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``texts`` with the term, for each group's terms."""
    read = docs.select(
        *(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in GROUP),
        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"),
    )
    parts = read.mapInArrow(_counted, "lang string, source string, term string, n long, texts long")
    return parts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share in billionths, rounded down, plus one; exact for counts of any size."""
    over = (count + 1).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", over, (total + terms).cast("decimal(20,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def group_shares(docs: DataFrame, least_texts: int = 3) -> tuple[DataFrame, DataFrame]:
    """The groups, and the terms of each that its language keeps, both written to the shared folder.

    A language keeps the terms that at least ``least_texts`` of its documents have.  Groups have
    ``terms``, the number kept by the language, ``known``, how many of them occur in the group, and
    ``none``, the share of a term that does not.  Terms have ``n`` occurrences in the group and ``total`` in the
    language, and their shares ``own`` and ``common``.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("texts").alias("texts"))
        .where(F.col("texts") >= least_texts).drop("texts"), "kept-terms"
    )
    found = counts.drop("texts").join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    sizes = found.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("known"), F.sum("n").alias("size"))
    groups = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in GROUP)).distinct()
    groups = groups.join(langs, "lang", "left").join(sizes, GROUP, "left").na.fill(0, ["terms", "lang_size", "known", "size"])
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("size"), F.col("terms")))
    groups = stored(groups.withColumn("none", none), "groups")
    terms = found.join(groups, GROUP).select(
        *GROUP, "term", "n", "total", "none",
        _share(F.col("n"), F.col("size"), F.col("terms")).alias("own"),
        _share(F.col("total"), F.col("lang_size"), F.col("terms")).alias("common"),
    )
    return groups, stored(terms, "group-terms")


def _other(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with these columns named as those of the other source of a pair."""
    return df.select("lang", *(F.col(c).alias(f"other_{c}") for c in names), *(["term"] if "term" in df.columns else []))


def source_gaps(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: how far each source is from each other one of its language.

    The value sums over all terms that the language keeps.  Terms that neither source has are
    counted, not listed; those of one source only are summed by share, and only those of both are
    joined, which corrects what the sums say about them.
    """
    p, q, none, other_none = (F.col(c) for c in ("own", "other_own", "none", "other_none"))
    differ = F.col("source") != F.col("other_source")
    pair = ["lang", "source", "other_source"]
    shares = terms.groupBy(*GROUP, "own").agg(F.count(F.lit(1)).alias("k"))
    bases = groups.select(*GROUP, "none")
    rest = groups.where("terms > 0").select(*GROUP, F.col("none").alias("own"), (F.col("terms") - F.col("known")).alias("k"))
    ours = shares.unionByName(rest).join(_other(bases, "source", "none"), "lang").where(differ).select(
        *pair, (F.col("k") * _gap(p, other_none)).alias("value"))
    theirs = _other(shares, "source", "own", "k").join(bases, "lang").join(
        _other(bases, "source", "none"), ["lang", "other_source"]).where(differ).select(
        *pair, (F.col("other_k") * (_gap(none, q) - _gap(none, other_none))).alias("value"))
    both = terms.join(_other(terms, "source", "own", "none"), ["lang", "term"]).where(differ).select(
        *pair, (_gap(p, q) - _gap(p, other_none) - _gap(none, q) + _gap(none, other_none)).alias("value"))
    without = groups.where("terms = 0").select(*GROUP).join(_other(bases, "source"), "lang").where(differ).select(
        *pair, F.lit(0).cast("long").alias("value"))
    parts = [part.groupBy(*pair).agg(F.sum("value").alias("value")) for part in (ours, theirs, both, without)]
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return whole.groupBy(*pair).agg(F.sum("value").alias("value")).withColumnRenamed("other_source", "item")


def skyband(n: np.ndarray, total: np.ndarray, k: int) -> np.ndarray:
    """Which terms, given in UTF-8 order, fewer than ``k`` earlier ones dominate.

    One dominates another if its ``n`` is as high and its ``total`` as low.  If ``k`` terms dominate a
    term, then so do ``k`` of the skyband, so the others need no second look.
    """
    keep = np.zeros(len(n), bool)
    for start in range(0, len(n), 1000):
        own, all_ = n[start:start + 1000], total[start:start + 1000]
        before = np.flatnonzero(keep[:start])
        above = ((n[before, None] >= own) & (total[before, None] <= all_)).sum(axis=0)
        above += np.triu((own[:, None] >= own) & (all_[:, None] <= all_), 1).sum(axis=0)
        keep[start:start + 1000] = above < k
    return keep


def _skybands(k: int, waiting: int = 20_000, most: int = 500_000):
    """Skyband of every group in a partition, in bounded memory."""
    def reduced(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = _plain(pd.concat(parts)).sort_values("term")
        # Terms with equal numbers dominate those spelled later.
        rows = rows[rows.groupby(["n", "total"]).cumcount() < k]
        return rows[skyband(rows["n"].to_numpy(), rows["total"].to_numpy(), k)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, list[pd.DataFrame]] = {}
        for batch in batches:
            for group, rows in batch.groupby(GROUP):
                parts = held.setdefault(group, [])
                parts.append(rows)
                if sum(map(len, parts)) > waiting + len(parts[0]):
                    parts[:] = [reduced(parts)]
            # Very many groups leave early; the next merge sees them again.
            if sum(len(rows) for parts in held.values() for rows in parts) > most:
                yield from map(reduced, held.values())
                held.clear()
        yield from map(reduced, held.values())

    return run


def telling_terms(terms: DataFrame, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` of terms with a higher share in a source than in its language.

    Holds the ``top`` terms of every source and others of its skyband.
    """
    above = terms.where("own > common").select(*GROUP, "term", "n", "total", "own", "common")
    band = above.mapInPandas(_skybands(top), above.schema)
    # A source with very many partial skybands is merged in several tasks.
    spread = band.repartition(*GROUP, F.pmod(F.xxhash64("term"), F.lit(16)))
    merged = spread.mapInPandas(_skybands(top), above.schema)
    return merged.select(*GROUP, F.col("term").alias("item"), _gap(F.col("own"), F.col("common")).alias("value"))


def source_audit(docs: DataFrame, top: int = 200, least_texts: int = 3) -> DataFrame:
    """What sets every source of every language apart, ranked.

    Reads ``text``, ``lang`` and ``source`` of all documents; null is empty, repeated rows count each
    time, other columns play no part.  Rows have ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``,
    from 1 in each part by falling value, then rising item.  Part ``pair`` lists all other
    sources of the language by their distance, 0 where the language keeps no term; part ``term``
    lists the ``top`` terms with a higher share than in the language as a whole.
    """
    groups, terms = group_shares(docs, least_texts)
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(order).alias("rank")
        return found.select(*GROUP, F.lit(part).alias("part"), "item", "value", rank)

    return ranked(source_gaps(groups, terms), "pair").unionByName(
        ranked(telling_terms(terms, top), "term").where(F.col("rank") <= top))
