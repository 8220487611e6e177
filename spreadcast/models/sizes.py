"""Final sizes of cascades foretold from their first hours, learned across cascades.

A growth model of one cascade knows nothing but its own past.  Here cascades whose outcome is
known teach how the count after some hours foretells the count after some days, and newer
cascades are forecast with what the older ones taught.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.models.stats import div
from spreadcast.operators.curves import TRAIN_FRACTION, split_label
from spreadcast.operators.numbering import second_offsets
from spreadcast.runtime import cut_lineage

# Seconds after a cascade's first reshare: six hours and three days.
EARLY = 21600
FINAL = 259200


def known_outcomes(events: DataFrame, early: int = EARLY, final: int = FINAL, fraction=TRAIN_FRACTION) -> DataFrame:
    """``cascade_id``, ``n_early``, ``n_final`` and ``split`` of cascades that are at least ``final`` seconds old.

    A cascade's age is the time from its first event to the latest event of all cascades.  The
    older ones, by first events over ``fraction`` of their range, are for training, the newer ones for test.
    """
    elapsed = F.col("seconds") - F.col("_first")
    counts = cut_lineage(second_offsets(events, "cascade_id", "seconds").groupBy("cascade_id").agg(
        F.min("_first").alias("first"), F.max("_last").alias("last"),
        *(F.sum(F.when(elapsed <= limit, F.col("_k")).otherwise(0)).alias(name)
          for limit, name in ((early, "n_early"), (final, "n_final"))),
    ))
    known = counts.crossJoin(F.broadcast(counts.agg(F.max("last").alias("end")))).where(
        F.col("first") + final <= F.col("end"))
    firsts = known.agg(F.min("first").alias("oldest"), (F.max("first") - F.min("first")).alias("range"))
    split = split_label(F.col("first") - F.col("oldest"), F.col("range"), fraction)
    return known.crossJoin(F.broadcast(firsts)).select("cascade_id", "n_early", "n_final", split.alias("split"))


def size_forecasts(outcomes: DataFrame) -> DataFrame:
    """``forecast`` of every test cascade's final count, by one line through the logarithms of the training counts."""
    x, y = F.log("n_early"), F.log("n_final")
    slope = F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(div(F.covar_pop(x, y), F.var_pop(x)))
    line = outcomes.where(F.col("split") == "train").agg(
        slope.alias("slope"), (F.avg(y) - slope * F.avg(x)).alias("intercept"))
    return outcomes.where(F.col("split") == "test").crossJoin(F.broadcast(line)).select(
        "cascade_id", "n_early", "n_final", F.exp(F.col("intercept") + F.col("slope") * x).alias("forecast"))


def size_ranges(outcomes: DataFrame, share: float = 0.8, least: int = 30) -> DataFrame:
    """The range that holds each test cascade's final count with probability ``share``.

    How much a count still grows scatters more for small cascades, so the quantiles of growth are
    taken per class of early counts, each twice as wide as the one before.  A cascade takes those of its
    own class, or of the nearest smaller one with ``least`` training cascades, or else of all.
    """
    size = F.floor(F.log2("n_early"))
    growth = F.percentile_approx(F.col("n_final") / F.col("n_early"), [(1 - share) / 2, (1 + share) / 2], 10000)
    learned = outcomes.where(F.col("split") == "train").rollup(size.alias("size")).agg(
        growth.alias("growth"), F.count(F.lit(1)).alias("k")).where(F.col("size").isNull() | (F.col("k") >= least))
    # At most one row for each power of two.
    classes = learned.agg(F.collect_list(F.struct(F.coalesce("size", F.lit(-1)).alias("size"), "growth")).alias("classes"))
    own = F.array_max(F.filter("classes", lambda c: c["size"] <= size))["growth"]
    ranges = outcomes.where(F.col("split") == "test").crossJoin(F.broadcast(classes)).withColumn("own", own)
    # Ratios of counts times a count: a little leeway keeps counts at the ends inside.
    return ranges.select(
        "cascade_id", "n_early", "n_final",
        F.greatest(F.col("n_early") * F.col("own")[0] * (1 - 1e-12), F.col("n_early")).alias("lower"),
        (F.col("n_early") * F.col("own")[1] * (1 + 1e-12)).alias("upper"),
    )
