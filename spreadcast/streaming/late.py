"""Statuses that come too late for a watermarked stream, kept for the backfill.

The watermark is the stream's own clock: what a status meets when it is fetched is the latest
posting time of all statuses fetched before it, less an allowed delay.  A status posted before that is late.

Every micro-batch appends its late statuses to a sink of their own, judged by what has landed so
far.  Statuses land only roughly in the order of fetching, and a copy may land before an
earlier one, so :func:`read_late_rejects` judges all of them again by their earliest copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadcast.operators.numbering import largest_before
from spreadcast.operators.statuses import earliest_copy_key, valid_statuses_parsed
from spreadcast.streaming.ledger import batch_path, read_ledger, run_source, write_batch

COPY = "id long, created_at string, text string, parent_id long, user_id long, ts timestamp, fetched_at timestamp"
LATE = "id long, parent_id long, ts timestamp, fetched_at timestamp, watermark timestamp"
MINUTE = "minute long, ts timestamp"

DAY = 86400


def _earliest(copies: DataFrame) -> DataFrame:
    """One row for each status, from its earliest copy."""
    own = F.struct("created_at", "text", "parent_id", "user_id", "ts", "fetched_at")
    return copies.groupBy("id").agg(F.min_by(own, earliest_copy_key()).alias("c")).select("id", "c.*")


def _rejected(statuses: DataFrame, clock: DataFrame, at: str, delay: int) -> DataFrame:
    """Statuses posted before the watermark that ``clock`` shows for their ``at``."""
    watermark = F.timestamp_micros(F.unix_micros("before") - F.lit(delay * 1_000_000))
    met = statuses.join(clock, at).withColumn("watermark", watermark)
    return met.where(F.col("ts") < F.col("watermark")).select("id", "parent_id", "ts", "fetched_at", "watermark")


def late_statuses(statuses: DataFrame, delay: int = DAY) -> DataFrame:
    """The late ones among ``statuses``, which hold one row for each, with the watermark they met."""
    timed = statuses.withColumn("at", F.unix_micros("fetched_at"))
    return _rejected(timed, largest_before(timed, "at", "ts", (1_000_000, DAY)), "at", delay)


def _minute(fetched_at: Column) -> Column:
    return F.floor(F.unix_seconds(fetched_at) / 60)


def start_late_rejects(statuses: DataFrame, sink: str, checkpoint: str, delay: int = DAY,
                       available_now: bool = False) -> StreamingQuery:
    """Append the late statuses of every micro-batch to ``sink``, resumable from ``checkpoint``.

    Under ``sink``, ``late`` holds them, ``copies`` every batch's earliest copy of each valid status, and
    ``clock`` the latest posting time for each minute of fetching.  A batch reads its own copies and the
    clock, whose rows are as many as the stream has had minutes, so its cost doesn't grow with what came before.
    Within a minute the clock stands still, so a status that is late by what this minute
    brought shows only when the sink is read.
    """
    source = run_source("late", checkpoint)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_batch(_earliest(valid_statuses_parsed(batch)), f"{sink}/copies", source, epoch)
        own = spark.read.schema(COPY).parquet(batch_path(f"{sink}/copies", source, epoch)).withColumn(
            "minute", _minute(F.col("fetched_at")))
        write_batch(own.groupBy("minute").agg(F.max("ts").alias("ts")), f"{sink}/clock", source, epoch)
        clock = largest_before(read_ledger(spark, f"{sink}/clock", MINUTE), "minute", "ts", (1440,))
        write_batch(_rejected(own, clock, "minute", delay), f"{sink}/late", source, epoch)

    writer = statuses.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName("late-rejects").start()


def read_late_rejects(spark: SparkSession, sink: str, delay: int = DAY) -> DataFrame:
    """Every late status once, with the watermark it met, whatever order the copies of all statuses landed in."""
    return late_statuses(_earliest(read_ledger(spark, f"{sink}/copies", COPY)), delay)


def read_live_rejects(spark: SparkSession, sink: str) -> DataFrame:
    """Late statuses as the batches appended them."""
    return read_ledger(spark, f"{sink}/late", LATE).select(*(name.split()[0] for name in LATE.split(", ")))
