"""Skew-safe running positions within a group.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sorts a
whole group in one task, which fails when one cascade holds a large share of
all rows.  Here the order is split on a whole-second column:

1. rows are counted per ``(key, second)``, combining map-side;
2. the per-second counts get their running totals in a window over each key,
   which holds at most one row per busy second of that key: its size is set
   by the key's time span, never by how many rows the key has;
3. each row joins its ``(key, second)`` offset and is ranked only among the
   rows of that one second.

The per-row shuffle is hashed on ``(key, second)``, which spreads a hot
cascade over as many tasks as it has busy seconds, and the window ranking
the ties reuses that shuffle.  The offsets also carry the key's first and
last second and its size, so curves need no second join for their bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def second_offsets(df: DataFrame, key: str, second: str) -> DataFrame:
    """Per ``(key, second)``: rows in it (``_k``), rows before it (``_before``),
    and the key's ``_first``/``_last`` second and size ``_total``."""
    per_second = df.groupBy(key, second).agg(F.count(F.lit(1)).alias("_k"))
    by_key = Window.partitionBy(key)
    earlier = by_key.orderBy(second).rowsBetween(Window.unboundedPreceding, -1)
    return per_second.select(
        key, second, "_k",
        F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_before"),
        F.min(second).over(by_key).alias("_first"),
        F.max(second).over(by_key).alias("_last"),
        F.sum("_k").over(by_key).alias("_total"),
    )


def number_by_second(df: DataFrame, key: str, second: str, ties: list, name: str = "n") -> DataFrame:
    """Add ``name`` = 1-based position within ``key`` ordered by ``second`` then ``ties``.

    Rows must be unique in ``(key, second, *ties)``.  Also adds ``_first``,
    ``_last`` and ``_total`` (the key's bounds and size), ``_k`` (rows sharing
    the second) and ``_tie_rank`` (position among them).
    """
    offsets = second_offsets(df, key, second)
    rows = df.join(offsets, [key, second])
    tie_rank = F.row_number().over(Window.partitionBy(key, second).orderBy(*ties))
    return rows.withColumn("_tie_rank", tie_rank).withColumn(name, F.col("_before") + F.col("_tie_rank"))


def running_max_by_second(df: DataFrame, key: str, second: str, ties: list, value: str,
                          name: str = "running_max") -> DataFrame:
    """Add ``name`` = the largest ``value`` of this and all earlier rows of ``key``.

    Same plan as :func:`number_by_second`: maxima per second, their running
    maximum over the seconds of a key, then a running maximum among the rows
    of one second.
    """
    per_second = df.groupBy(key, second).agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(key).orderBy(second).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_second.select(key, second, F.max("_m").over(earlier).alias("_prior"))
    rows = df.join(offsets, [key, second])
    within = Window.partitionBy(key, second).orderBy(*ties).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.greatest(F.col("_prior"), F.max(value).over(within))).drop("_prior")


def largest_before(df: DataFrame, at: str, value: str, spans: tuple[int, ...]) -> DataFrame:
    """For every distinct whole number ``at``, the largest ``value`` at smaller ones, as ``before``.

    Null where there is none.  Maxima are taken per ``at``, then per span of the first width, and so
    on: a window sorts the places of one span only, and the last one the spans of the greatest width.
    """
    places = df.groupBy(at).agg(F.max(value).alias("_top"))
    if not spans:
        earlier = Window.orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        return places.select(at, F.max("_top").over(earlier).alias("before"))
    span = f"_span{len(spans)}"
    places = places.withColumn(span, F.call_function("div", F.col(at), F.lit(spans[0])))
    earlier = Window.partitionBy(span).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    within = places.select(at, span, F.max("_top").over(earlier).alias("_within"))
    return within.join(largest_before(places, span, "_top", spans[1:]), span).select(
        at, F.greatest("before", "_within").alias("before"))
