"""Sufficient statistics of points, grouped by key and distinct x.

Rows that share a key and an x value differ only in their label, so the fits
need per ``(key, x)`` only the row count and the moments of y and z
(z = ln(max(y, 0.1)), the Poisson start value).  Grouping on ``(key, x)``
combines map-side and keeps a hot cascade spread over many tasks; the
result has at most one row per distinct time of each cascade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "_key"


def keyed(df: DataFrame, key: str | None) -> DataFrame:
    """Copy the grouping key into ``_key``; ``None`` groups every row together."""
    return df.withColumn(KEY, F.col(key) if key else F.lit(0).cast("long"))


def point_stats(points: DataFrame, key: str | None, x: str, y: str, shift_to_min: bool = False) -> DataFrame:
    """Per ``(_key, x)``: row count ``k``, sum ``sy`` and moments about the key's smallest values.

    ``e`` = x − x0, where ``x0`` is 0, or the key's smallest x when ``shift_to_min`` is set
    (fits on raw epoch times use it to keep sums of powers well conditioned).  ``y0``
    is the key's smallest y; ``dy`` and ``dyy`` sum y − y0 and its square, so that high
    counts keep the precision of low ones; ``flat_y`` says that all y of the key are
    equal.  ``z0``, ``dz``, ``dzz`` and ``flat_z`` are the same for z.
    """
    rows = keyed(points, key).select(KEY, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    rows = rows.withColumn("z", F.log(F.greatest(F.col("y"), F.lit(0.1))))
    own = [
        column
        for v in ("y", "z")
        for column in (F.sum(v).alias(f"s{v}"), F.min(v).alias(f"{v}_low"), F.max(v).alias(f"{v}_high"),
                       (F.var_pop(v) * F.count(v)).alias(f"{v}_spread"))
    ]
    stats = rows.groupBy(KEY, "x").agg(F.count(F.lit(1)).alias("k"), *own)
    least = stats.groupBy(KEY).agg(
        F.min("x").alias("x0"), F.min("y_low").alias("y0"), F.min("z_low").alias("z0"),
        (F.min("y_low") == F.max("y_high")).alias("flat_y"), (F.min("z_low") == F.max("z_high")).alias("flat_z"),
    )
    if not shift_to_min:
        least = least.withColumn("x0", F.lit(0.0))
    about = []
    for v in ("y", "z"):
        moved = F.col(f"s{v}") - F.col("k") * F.col(f"{v}0")
        about += [moved.alias(f"d{v}"), (F.col(f"{v}_spread") + moved * moved / F.col("k")).alias(f"d{v}{v}")]
    return stats.join(least, KEY).select(
        KEY, "x", "x0", (F.col("x") - F.col("x0")).alias("e"), "k", "sy", "y0", "z0", "flat_y", "flat_z", *about
    )


def div(a, b):
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(a, b)
