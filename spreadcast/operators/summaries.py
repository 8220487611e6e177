"""Per-cascade summaries: size, resharers, timing, early growth, top cascades.

Everything here reads either grouped aggregates of the events or the
per-second offsets of :mod:`spreadcast.operators.numbering`, which hold one
row per busy second of a cascade; no summary sorts a cascade's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadcast.functions.times import epoch_seconds, parse_service_time, utc_text
from spreadcast.operators.numbering import number_by_second, second_offsets

# Checkpoints of early growth, in seconds after the first reshare.
CHECKPOINTS = {"n_1h": 3600, "n_6h": 21600, "n_24h": 86400}


def cascade_summary(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Size, distinct resharers, first/last reshare, span, time to half and delay after the post."""
    offsets = second_offsets(events, "cascade_id", "seconds")
    half = F.ceil(F.col("_total") / F.lit(2.0))
    halves = offsets.where((F.col("_before") < half) & (half <= F.col("_before") + F.col("_k"))).select(
        "cascade_id", (F.col("seconds") - F.col("_first")).alias("half_elapsed"),
        F.col("_first").alias("first_seconds"), F.col("_last").alias("last_seconds"),
        F.col("_total").alias("n_events"),
    )
    users = events.groupBy("cascade_id").agg(F.count_distinct("user_id").alias("n_users"))
    post_time = posts.select(
        F.col("post_id").alias("cascade_id"),
        epoch_seconds(parse_service_time(F.col("created_at"))).alias("_post_seconds"),
    ).groupBy("cascade_id").agg(F.min("_post_seconds").alias("_post_seconds"))
    j = halves.join(users, "cascade_id").join(post_time, "cascade_id", "left")
    return j.select(
        "cascade_id", "n_events", "n_users",
        F.timestamp_seconds("first_seconds").alias("first_ts"),
        F.timestamp_seconds("last_seconds").alias("last_ts"),
        (F.col("last_seconds") - F.col("first_seconds")).alias("span_seconds"),
        "half_elapsed",
        (F.col("first_seconds") - F.col("_post_seconds")).alias("first_delay_seconds"),
    )


def top_cascades(events: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest cascades (ties to the smaller id) with their authors."""
    sizes = events.groupBy("cascade_id").agg(F.count(F.lit(1)).alias("n_events"))
    top = sizes.orderBy(F.desc("n_events"), F.asc("cascade_id")).limit(k)
    # The top table has at most k rows, so it may be broadcast, and so may their authors.
    authors = posts.select(F.col("post_id").alias("cascade_id"), "author_id").join(
        F.broadcast(top.select("cascade_id")), "cascade_id", "left_semi"
    ).groupBy("cascade_id").agg(F.min("author_id").alias("author_id"))
    named = top.join(F.broadcast(authors), "cascade_id", "left")
    ranked = named.select(
        # A window over the k kept rows only.
        F.row_number().over(Window.orderBy(F.desc("n_events"), F.asc("cascade_id"))).cast("long").alias("rank"),
        "cascade_id", "n_events", "author_id",
    )
    return ranked


def approx_distinct_resharers(events: DataFrame, log_registers: int = 14) -> DataFrame:
    """Exact size and a sketched number of distinct users per cascade.

    The sketch lists its first users, so it is close to exact for small cascades.
    """
    return events.groupBy("cascade_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)), F.lit(0)).cast("double").alias("approx_users"),
    )


def approx_delay_quantiles(curve: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of elapsed time per cascade (mergeable sketches)."""
    agg = curve.groupBy("cascade_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.percentile_approx("elapsed", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("cascade_id", "n_events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def growth_checkpoints(events: DataFrame) -> DataFrame:
    """Reshares reached 1, 6 and 24 hours after the first one, from per-second counts."""
    offsets = second_offsets(events, "cascade_id", "seconds")
    elapsed = F.col("seconds") - F.col("_first")
    agg = offsets.groupBy("cascade_id").agg(
        *[F.sum(F.when(elapsed <= s, F.col("_k")).otherwise(0)).cast("long").alias(name) for name, s in CHECKPOINTS.items()],
        F.sum("_k").cast("long").alias("n_total"),
    )
    return agg.select("cascade_id", *CHECKPOINTS, "n_total",
                      (F.col("n_24h") / F.col("n_total")).alias("share_24h"))


def arrival_counter(events: DataFrame, start: int = 1) -> DataFrame:
    """Events numbered in fetch order within their cascade, the first getting ``start``."""
    rows = events.withColumn("_fetch_second", F.floor(F.unix_micros("fetched_at") / F.lit(1_000_000)))
    rows = number_by_second(rows, "cascade_id", "_fetch_second", ["fetched_at", "event_id"], name="_n")
    return rows.select("cascade_id", "event_id", (F.col("_n") + F.lit(start - 1)).alias("arrival_n"))


def latest_reshares_report(events: DataFrame, posts: DataFrame, k: int = 100) -> DataFrame:
    """For each tracked post, its ``k`` newest reshares with UTC date text and running count."""
    tracked = posts.select(F.col("post_id").alias("cascade_id")).where(F.col("cascade_id").isNotNull())
    rows = events.join(tracked, "cascade_id", "left_semi")
    numbered = number_by_second(rows, "cascade_id", "seconds", ["event_id"], name="n")
    kept = numbered.where(F.col("n") > F.col("_total") - F.lit(k))
    return kept.select(
        F.col("cascade_id").alias("post_id"), F.col("event_id").alias("id"),
        utc_text(F.col("seconds")).alias("date"), "n",
    )


def trending_posts(events: DataFrame, hours: int = 24, k: int = 10) -> DataFrame:
    """For every UTC hour with events, the ``k`` cascades that grew most in the ``hours`` up to its end.

    ``n_before`` is a cascade's growth in as many hours before those.  Events are counted per
    cascade and hour first; each count then goes to the later hours that it falls into.
    """
    counts = events.groupBy("cascade_id", F.floor(F.col("seconds") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    reach = F.explode(F.sequence(F.lit(0), F.lit(2 * hours - 1))).alias("age")
    spread = counts.select("cascade_id", "n", "hour", reach).withColumn("hour", F.col("hour") + F.col("age"))
    recent = F.col("age") < hours
    grown = spread.join(counts.select("hour").distinct(), "hour", "left_semi").groupBy("hour", "cascade_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("n_24h"),
        F.coalesce(F.sum(F.when(~recent, F.col("n"))), F.lit(0)).alias("n_before"),
    ).where("n_24h > 0")
    # Spark keeps the first k rows of each task before it brings an hour together.
    place = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("n_24h"), "cascade_id"))
    return grown.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.col("rank").cast("long").alias("rank"),
        "cascade_id", "n_24h", "n_before")
