"""Growth curves, time bounds and the 80% time split.

A curve numbers each cascade's events oldest first and rebases their times
to the cascade's first event.  All per-row bounds come from the skew-safe
second offsets of :mod:`spreadcast.operators.numbering`; per-cascade tables
are plain grouped aggregates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadcast.operators.numbering import number_by_second, second_offsets

# Share of a cascade's time span used for training.
TRAIN_FRACTION = Fraction(4, 5)

CURVE_COLUMNS = ["cascade_id", "event_id", "seconds", "elapsed", "cum_count"]


def _ratio(fraction) -> tuple[int, int]:
    """``fraction`` as two whole numbers; a float is taken as the decimal that it prints as."""
    f = Fraction(str(fraction) if isinstance(fraction, float) else fraction)
    if f.denominator > 1_000_000_000:
        # Times in seconds multiplied by more would leave the range of 64 bits.
        raise ValueError(f"{fraction} needs a denominator above 1,000,000,000")
    return f.numerator, f.denominator


def split_label(elapsed: Column, span: Column, fraction=TRAIN_FRACTION) -> Column:
    """'train' / 'boundary' / 'test' by exact integer comparison with fraction × span."""
    num, den = _ratio(fraction)
    left = elapsed * F.lit(den)
    right = span * F.lit(num)
    return F.when(left < right, "train").when(left > right, "test").otherwise("boundary")


def curve_frame(events: DataFrame, key: str = "cascade_id", order_id: str = "event_id") -> DataFrame:
    """Numbered events with ``elapsed``, 0-based ``cum_count``, ``span`` and ``n_events``."""
    rows = number_by_second(events, key, "seconds", [order_id], name="_n")
    return rows.select(
        "*",
        (F.col("seconds") - F.col("_first")).alias("elapsed"),
        (F.col("_n") - 1).cast("double").alias("cum_count"),
        (F.col("_last") - F.col("_first")).alias("span"),
        F.col("_total").alias("n_events"),
    )


def build_curves(events: DataFrame) -> DataFrame:
    """cascade_id, event_id, seconds, elapsed and the 0-based running count."""
    return curve_frame(events).select(*CURVE_COLUMNS)


def cumulative_counts(events: DataFrame, start: int = 1) -> DataFrame:
    """Position of each event in its cascade, oldest first, counting from ``start``."""
    rows = number_by_second(events, "cascade_id", "seconds", ["event_id"], name="_n")
    return rows.select("cascade_id", "event_id", (F.col("_n") + F.lit(start - 1)).alias("n"))


def _with_bounds(events: DataFrame) -> DataFrame:
    offsets = second_offsets(events, "cascade_id", "seconds").select("cascade_id", "seconds", "_first", "_last")
    return events.join(offsets, ["cascade_id", "seconds"])


def rebased_times(events: DataFrame) -> DataFrame:
    """Seconds since the cascade's first event; the origin is that first second."""
    rows = _with_bounds(events)
    return rows.select(
        "cascade_id", "event_id", F.col("_first").alias("origin"),
        (F.col("seconds") - F.col("_first")).alias("elapsed"),
    )


def attach_time_bounds(events: DataFrame) -> DataFrame:
    """Every event beside its cascade's first and last second."""
    rows = _with_bounds(events)
    return rows.select(
        "cascade_id", "event_id", "seconds",
        F.col("_first").alias("first_seconds"), F.col("_last").alias("last_seconds"),
    )


def cascade_time_bounds(events: DataFrame) -> DataFrame:
    """First and last second, span and size of each cascade (one grouped aggregate)."""
    agg = events.groupBy("cascade_id").agg(
        F.min("seconds").alias("first_seconds"),
        F.max("seconds").alias("last_seconds"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "cascade_id", "first_seconds", "last_seconds",
        (F.col("last_seconds") - F.col("first_seconds")).alias("span"), "n",
    )


def split_cutoffs(events: DataFrame, fraction=TRAIN_FRACTION) -> DataFrame:
    """Cutoff = first + fraction × span, rounded once to the nearest double."""
    num, den = _ratio(fraction)
    bounds = cascade_time_bounds(events)
    return bounds.select(
        "cascade_id", "first_seconds", "span",
        ((F.col("first_seconds") * den + F.col("span") * num).cast("double") / F.lit(float(den))).alias("cutoff"),
        ((F.col("span") * num).cast("double") / F.lit(float(den))).alias("cutoff_elapsed"),
    )


def split_frame(events: DataFrame, fraction=TRAIN_FRACTION) -> DataFrame:
    """The curve frame with the ``split`` label of every row."""
    rows = curve_frame(events)
    return rows.withColumn("split", split_label(F.col("elapsed"), F.col("span"), fraction))


def split_assignment(events: DataFrame, fraction=TRAIN_FRACTION) -> DataFrame:
    return split_frame(events, fraction).select("cascade_id", "event_id", "elapsed", "cum_count", "split")


def train_rows(events: DataFrame, fraction=TRAIN_FRACTION) -> DataFrame:
    rows = split_frame(events, fraction).where(F.col("split") == "train")
    return rows.select("cascade_id", "event_id", "elapsed", "cum_count")


def holdout_rows(events: DataFrame, fraction=TRAIN_FRACTION) -> DataFrame:
    rows = split_frame(events, fraction).where(F.col("split") == "test")
    return rows.select("cascade_id", "event_id", "elapsed", "cum_count")


def split_counts_of(labelled: DataFrame, key: str = "cascade_id") -> DataFrame:
    """Train, boundary and test rows per key of a labelled curve."""
    return labelled.groupBy(key).agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "boundary").alias("n_boundary"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )


def split_counts(events: DataFrame, fraction=TRAIN_FRACTION) -> DataFrame:
    """Split sizes per cascade, computed on per-second counts rather than rows."""
    offsets = second_offsets(events, "cascade_id", "seconds")
    label = split_label(F.col("seconds") - F.col("_first"), F.col("_last") - F.col("_first"), fraction)
    return offsets.groupBy("cascade_id").agg(
        F.sum(F.when(label == "train", F.col("_k")).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(label == "boundary", F.col("_k")).otherwise(0)).cast("long").alias("n_boundary"),
        F.sum(F.when(label == "test", F.col("_k")).otherwise(0)).cast("long").alias("n_test"),
    )


def same_second_ranks(events: DataFrame) -> DataFrame:
    """Position and group size of events sharing one second of one cascade."""
    by_second = Window.partitionBy("cascade_id", "seconds")
    return events.select(
        "cascade_id", "event_id", "seconds",
        F.row_number().over(by_second.orderBy("event_id")).cast("long").alias("second_rank"),
        F.count(F.lit(1)).over(by_second).alias("second_size"),
    )


def latest_reshares(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest events of each cascade, numbered over the whole cascade.

    Numbers come first; keeping ``n > size − k`` is then a row filter, not a
    per-cascade sort.
    """
    rows = number_by_second(events, "cascade_id", "seconds", ["event_id"], name="n")
    return rows.where(F.col("n") > F.col("_total") - F.lit(k)).select("cascade_id", "event_id", "seconds", "n")


def latest_split_rows(events: DataFrame, n: int = 100, fraction=TRAIN_FRACTION) -> DataFrame:
    """The ``n`` latest train rows and ``n`` latest test rows of each cascade.

    Train rows are a prefix and test rows a suffix of the time order, so the
    newest-first position is a subtraction from the split sizes.
    """
    rows = split_frame(events, fraction)
    sizes = split_counts(events, fraction)
    rows = rows.join(sizes, "cascade_id")
    position = (
        F.when(F.col("split") == "train", F.col("n_train") - F.col("cum_count"))
        .when(F.col("split") == "test", F.col("n_events") - F.col("cum_count"))
    ).cast("long")
    return (
        rows.where(F.col("split") != "boundary")
        .withColumn("position", position)
        .where(F.col("position") <= n)
        .select("cascade_id", "split", "position", "event_id", "elapsed", "cum_count")
    )


def curve_time_order(events: DataFrame, fraction=TRAIN_FRACTION) -> DataFrame:
    """Every curve row, cascades ascending and each cascade newest first.

    A global sort: range partitioning on the unique sort key balances a hot
    cascade across tasks.
    """
    rows = split_assignment(events, fraction)
    return rows.orderBy(F.col("cascade_id").asc(), F.col("elapsed").desc(), F.col("event_id").desc())
