"""Stateful streams: ids seen once, running totals and hourly growth per cascade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spreadcast.functions.times import epoch_seconds
from spreadcast.operators.statuses import valid_statuses_parsed
from spreadcast.runtime import SESSION_SETTINGS
from spreadcast.streaming.ledger import read_ledger, run_source, write_batch

SEEN = T.StructType([T.StructField("id", T.LongType()), T.StructField("first_fetched_at", T.TimestampType())])

TOTALS = T.StructType([
    T.StructField("cascade_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("max_id", T.LongType()), T.StructField("last_fetched_at", T.TimestampType()),
])

HOURLY = T.StructType([
    T.StructField("cascade_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n", T.LongType()),
])


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started after this keep what they remember on disk, not on the heap."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider, SESSION_SETTINGS[provider])


def stream_events(statuses: DataFrame) -> DataFrame:
    """Per-row normalization of landed statuses into event rows (copies not yet collapsed)."""
    valid = valid_statuses_parsed(statuses).where(F.col("parent_id").isNotNull())
    return valid.select(
        F.col("parent_id").alias("cascade_id"), F.col("id").alias("event_id"), "user_id", "ts",
        epoch_seconds(F.col("ts")).alias("seconds"), "fetched_at",
    )


def _writer(df: DataFrame, sink: str, source: str, checkpoint: str, mode: str, available_now: bool, name: str):
    def per_batch(batch: DataFrame, epoch: int) -> None:
        write_batch(batch, sink, run_source(source, checkpoint), epoch)

    keep_state_on_disk(df.sparkSession)
    w = df.writeStream.outputMode(mode).foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.queryName(name).start()


def start_drop_seen(statuses: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> list[StreamingQuery]:
    """Two queries over the landed statuses, both resumable from ``checkpoint``.

    ``ids`` passes every status id on once, ever: the ids seen so far stay in the keyed
    state store.  ``fetches`` notes each batch's earliest fetch of every id, since a copy
    that lands later may have been fetched earlier.
    """
    rows = statuses.where(F.col("id").isNotNull()).select("id", "fetched_at")
    ids = _writer(rows.select("id").dropDuplicates(["id"]), f"{sink}/ids", "ids", f"{checkpoint}/ids", "append",
                  available_now, "drop-seen")

    def per_batch(batch: DataFrame, epoch: int) -> None:
        earliest = batch.groupBy("id").agg(F.min("fetched_at").alias("first_fetched_at"))
        write_batch(earliest, f"{sink}/fetches", run_source("fetches", checkpoint), epoch)

    w = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{checkpoint}/fetches")
    if available_now:
        w = w.trigger(availableNow=True)
    return [ids, w.queryName("first-fetches").start()]


def read_seen_ids(spark: SparkSession, sink: str) -> DataFrame:
    """The ids as they were passed on, without any clean-up on reading."""
    return read_ledger(spark, f"{sink}/ids", "id long").select("id")


def read_seen(spark: SparkSession, sink: str) -> DataFrame:
    """Every id passed on, with its earliest fetch over all batches it landed in."""
    fetches = read_ledger(spark, f"{sink}/fetches", SEEN).groupBy("id").agg(
        F.min("first_fetched_at").alias("first_fetched_at"))
    return read_seen_ids(spark, sink).join(fetches, "id", "left")


EVENT_COPY = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("cascade_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])


def copy_key() -> Column:
    return F.struct(
        "fetched_at", F.col("created_at").isNull(), "created_at", F.col("text").isNull(), "text",
        F.col("cascade_id").isNull(), "cascade_id", F.col("user_id").isNull(), "user_id",
    )


def earliest_events(copies: DataFrame) -> DataFrame:
    """One row for each event, from the earliest of its copies."""
    own = F.struct(*EVENT_COPY.fieldNames()[1:])
    return copies.groupBy("event_id").agg(F.min_by(own, copy_key()).alias("c")).select("event_id", "c.*")


def start_running_totals(statuses: DataFrame, sink: str, checkpoint: str, available_now: bool = False):
    """Two queries over the landed statuses, both resumable from ``checkpoint``.

    ``live``: per cascade distinct events, largest id and latest fetch, kept in
    the keyed state store (event ids deduplicated first) and emitted every
    batch.  ``ledger``: each batch's earliest copy of every event; it settles
    which cascade an event belongs to and its first fetch whatever order its
    copies land in, and :func:`read_running_totals` compacts it exactly.
    """
    events = event_copies(statuses)
    live = events.dropDuplicates(["event_id"]).groupBy("cascade_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_id").alias("max_id"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    live_q = _writer(live, f"{sink}/live", "totals", f"{checkpoint}/live", "update", available_now, "running-totals")

    return [live_q, _start_event_ledger(events, f"{sink}/events", f"{checkpoint}/events", available_now)]


def event_copies(statuses: DataFrame) -> DataFrame:
    valid = valid_statuses_parsed(statuses).where(F.col("parent_id").isNotNull())
    return valid.select(
        F.col("id").alias("event_id"), F.col("parent_id").alias("cascade_id"), "fetched_at",
        "created_at", "text", "user_id", "ts",
    )


def _start_event_ledger(events: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append each batch's earliest copy of every event it holds."""
    def per_batch(batch: DataFrame, epoch: int) -> None:
        write_batch(earliest_events(batch), path, run_source("events", checkpoint), epoch)

    w = events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.queryName("event-ledger").start()


def read_events_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per event from its earliest-fetched copy over all batches."""
    return earliest_events(read_ledger(spark, path, EVENT_COPY))


def read_live_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The latest totals the live query emitted for every cascade."""
    ledger = read_ledger(spark, f"{sink}/live", TOTALS)
    return ledger.groupBy("cascade_id").agg(
        F.max("n").alias("n"), F.max("max_id").alias("max_id"), F.max("last_fetched_at").alias("last_fetched_at"))


def read_running_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Exact totals: every event counted once, in the cascade of its earliest copy."""
    events = read_events_ledger(spark, f"{sink}/events")
    return events.groupBy("cascade_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_id").alias("max_id"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def start_hourly_growth(statuses: DataFrame, sink: str, checkpoint: str, available_now: bool = False):
    """Reshares per cascade and UTC hour of reshare time, late events included.

    ``live``: hourly windows counted in the keyed state store, no watermark, so
    late events still update their hour.  ``ledger``: earliest copies of the
    events, from which :func:`read_hourly_growth` gives exact final counts.
    """
    events = event_copies(statuses)
    hourly = events.dropDuplicates(["event_id"]).groupBy(
        "cascade_id", F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    hourly = hourly.select("cascade_id", F.col("w.start").alias("window_start"), "n")
    live_q = _writer(hourly, f"{sink}/live", "hourly", f"{checkpoint}/live", "update", available_now, "hourly-growth")
    return [live_q, _start_event_ledger(events, f"{sink}/events", f"{checkpoint}/events", available_now)]


def _utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, whatever the session's time zone."""
    seconds = epoch_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def read_hourly_growth(spark: SparkSession, sink: str) -> DataFrame:
    """Final hourly counts with the running total at each hour's end.

    The running total is a window over the per-hour table (one row per busy
    hour of a cascade), never over events.
    """
    events = read_events_ledger(spark, f"{sink}/events")
    final = events.groupBy("cascade_id", _utc_hour(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("cascade_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return final.withColumn("cum_n", F.sum("n").over(upto))
