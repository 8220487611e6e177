"""Growth that levels off: ``y = final_size · x / (x + half_time)``, per key.

Lines and exponentials keep growing, cascades don't.  For a given half time the best final size
is a ratio of two sums, ``Σ y·g / Σ g²`` with ``g = x / (x + half_time)``, and the share of
``Σ y²`` that it explains is ``(Σ y·g)² / (Σ g² · Σ y²)``.  So only the half time is searched, on a
logarithmic scale: each round sums over all points at once for a row of half times per
bracket, then narrows the brackets to the neighbours of the best ones.

Along ``u = ln(half_time)`` the explained share ``f`` has ``|f''| <= 10``, so that a grid point within
``s`` of a maximum inside the range misses at most ``5·s²`` of it.  Brackets that cannot hold the
best half time by this bound are dropped; the ends of the range are grid points themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadcast.models.stats import div
from spreadcast.runtime import cut_lineage

# Half times tried in each bracket, ends included.
STEPS = 16
# Brackets that cover the whole range in the first round.
FIRST = 8


def leveling_mean(final_size: Column, half_time: Column, x: Column) -> Column:
    return final_size * x / (x + half_time)


def _explained(points: DataFrame, brackets: DataFrame, key: str) -> DataFrame:
    """For each bracket, its tried half times with the final size and explained share of each."""
    tried = [F.col("low") + (F.col("high") - F.col("low")) * i / STEPS for i in range(STEPS + 1)]
    share = [F.col("x") / (F.col("x") + F.exp(u)) for u in tried]
    sums = points.join(brackets, key).groupBy(key, "low", "high").agg(
        F.sum("syy").alias("syy"),
        *(F.sum(F.col("sy") * g).alias(f"yg{i}") for i, g in enumerate(share)),
        *(F.sum(F.col("k") * g * g).alias(f"gg{i}") for i, g in enumerate(share)),
    )
    found = F.array(*(
        F.struct(
            div(F.col(f"yg{i}") * F.col(f"yg{i}"), F.col(f"gg{i}") * F.col("syy")).alias("explained"),
            u.alias("u"), div(F.col(f"yg{i}"), F.col(f"gg{i}")).alias("final_size"),
        ) for i, u in enumerate(tried)
    ))
    return sums.select(key, "low", "high", found.alias("tried"))


def _narrowed(found: DataFrame, key: str) -> DataFrame:
    """Brackets around the peaks of every bracket that may still hold the best half time."""
    step = (F.col("high") - F.col("low")) / STEPS
    best = F.max(F.array_max("tried.explained")).over(Window.partitionBy(key))
    peaks = found.select(key, "low", "high", best.alias("best"), F.posexplode("tried").alias("i", "at"), "tried")
    beside = [F.coalesce(F.get("tried.explained", F.col("i") + d), F.lit(0.0)) for d in (-1, 1)]
    here = F.col("at.explained")
    # Half a step from the grid at most, so 5·(step / 2)² below the maximum.
    chosen = peaks.where((here > beside[0]) & (here >= beside[1]) & (here >= F.col("best") - 1.25 * step * step))
    return chosen.select(
        key, F.greatest(F.col("at.u") - step, F.col("low")).alias("low"), F.least(F.col("at.u") + step, F.col("high")).alias("high"))


def fit_leveling(points: DataFrame, key: str, x: str, y: str, widest: float = 100.0, rounds: int = 4,
                 least: int = 4) -> DataFrame:
    """Per key: ``n``, ``status``, ``final_size``, ``half_time`` and ``explained`` by least squares.

    ``half_time`` lies between 1 and ``widest`` times the key's largest x.  Status is 'too_few_rows' for
    keys with fewer than ``least`` distinct x, else 'ok'.  Rows of one key and x count as one with
    their sums, and every round reads these sums once.
    """
    value = F.col(y).cast("double")
    sums = cut_lineage(points.groupBy(key, F.col(x).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("k"), F.sum(value).alias("sy"), F.sum(value * value).alias("syy")))
    keys = cut_lineage(sums.groupBy(key).agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("places"), F.max("x").alias("last")))
    range_ = F.log(F.col("last") * widest)
    parts = F.explode(F.sequence(F.lit(0), F.lit(FIRST - 1))).alias("part")
    brackets = keys.where(F.col("places") >= least).select(key, range_.alias("range"), parts).select(
        key, (F.col("range") * F.col("part") / FIRST).alias("low"), (F.col("range") * (F.col("part") + 1) / FIRST).alias("high"))
    for left in reversed(range(rounds)):
        found = cut_lineage(_explained(sums, brackets, key))
        if left:
            brackets = _narrowed(found, key)
    best = found.groupBy(key).agg(F.max(F.array_max("tried")).alias("best"))
    return keys.join(best, key, "left").select(
        key, "n", F.when(F.col("places") >= least, "ok").otherwise("too_few_rows").alias("status"),
        "best.final_size", F.exp("best.u").alias("half_time"), "best.explained",
    )
