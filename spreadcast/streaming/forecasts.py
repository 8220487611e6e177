"""Growth models and forecasts of every cascade, kept up to date while statuses stream in.

A late event renumbers all later ones of its cascade, so running sums of the counts would go
wrong.  What stays true is how many events each second of a cascade had.  A micro-batch
appends what it changes about that: an event more, or an event less where an earlier copy names
another time or cascade.  These changes add up in any order.  The cascades that a batch touches are
fitted again from their counts, the others keep their forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadcast.functions.times import epoch_seconds
from spreadcast.models.fits import linear_models, poisson_models
from spreadcast.models.scoring import is_finite, predict_expr
from spreadcast.runtime import cut_lineage
from spreadcast.streaming.ledger import batch_path, read_ledger, run_source, write_batch
from spreadcast.streaming.state import EVENT_COPY, copy_key, earliest_events, event_copies

SECOND = "cascade_id long, seconds long, k long"
FORECAST = ("cascade_id long, model string, n long, status string, intercept double, slope double, "
            "forecast_at timestamp, forecast double")

DAY = 86400


def _changes(own: DataFrame, earlier: DataFrame) -> DataFrame:
    """How ``own`` copies change the events of each second, given all ``earlier`` ones.

    Ids rise with time, so files of earlier batches that hold only other ids are skipped.
    """
    low, high = own.agg(F.min("event_id"), F.max("event_id")).first()
    known = earlier.where(F.col("event_id").between(low, high)).join(own.select("event_id"), "event_id", "left_semi")
    copies = earliest_events(known).withColumn("known", F.lit(True)).unionByName(own.withColumn("known", F.lit(False)))
    place = F.struct("cascade_id", epoch_seconds(F.col("ts")).alias("seconds"))
    events = copies.groupBy("event_id").agg(
        F.min_by(place, copy_key()).alias("now"), F.max(F.when(F.col("known"), place)).alias("was"))
    moved = events.where(~F.col("now").eqNullSafe(F.col("was")))
    steps = moved.select(F.explode(F.array(
        F.struct(F.col("now").alias("at"), F.lit(1).alias("k")), F.struct(F.col("was").alias("at"), F.lit(-1).alias("k")))).alias("s"))
    return steps.where(F.col("s.at").isNotNull()).groupBy("s.at.cascade_id", "s.at.seconds").agg(F.sum("s.k").alias("k"))


def curve_of_counts(counts: DataFrame) -> DataFrame:
    """Curve points, one for each event, from how many events every second of a cascade has."""
    by_cascade = Window.partitionBy("cascade_id")
    earlier = by_cascade.orderBy("seconds").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.select(
        "cascade_id", "k", (F.col("seconds") - F.min("seconds").over(by_cascade)).alias("elapsed"),
        F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("before"))
    places = F.sequence("before", F.col("before") + F.col("k") - 1).cast("array<double>")
    return placed.select("cascade_id", "elapsed", F.explode(places).alias("cum_count"))


def fitted_forecasts(counts: DataFrame, cascades: DataFrame, ahead: int = DAY) -> DataFrame:
    """Line and Poisson model of each of ``cascades``, and the count they foresee ``ahead`` seconds after its last event."""
    curve = curve_of_counts(counts)
    models = linear_models(curve, "cascade_id", "elapsed", "cum_count", cascades).unionByName(
        poisson_models(curve, "cascade_id", "elapsed", "cum_count", cascades))
    times = counts.groupBy("cascade_id").agg(F.min("seconds").alias("first"), (F.max("seconds") + ahead).alias("at"))
    ok = F.col("status") == "ok"
    value = predict_expr(F.col("model"), F.col("intercept"), F.col("slope"), F.col("at") - F.col("first"))
    return models.join(times, "cascade_id", "left").withColumn("value", value).select(
        "cascade_id", "model", "n", "status", F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("slope")).alias("slope"), F.timestamp_seconds("at").alias("forecast_at"),
        F.when(ok & is_finite(F.col("value")), F.col("value")).alias("forecast"))


def start_live_forecasts(statuses: DataFrame, sink: str, checkpoint: str, ahead: int = DAY,
                         available_now: bool = False) -> StreamingQuery:
    """Publish new forecasts of the cascades in every micro-batch; ``sink`` belongs to this ``checkpoint`` alone.

    Under ``sink``, ``events`` holds each batch's earliest copies, ``seconds`` its changes and ``forecasts`` what
    it published.  A batch that is run again after a failure looks at the batches before it only
    and replaces what it wrote, so nothing counts twice.
    """
    source = run_source("forecasts", checkpoint)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession

        def written(df: DataFrame, name: str) -> DataFrame:
            write_batch(df, f"{sink}/{name}", source, epoch)
            return spark.read.schema(df.schema).parquet(batch_path(f"{sink}/{name}", source, epoch))

        own = written(earliest_events(batch), "events")
        if own.isEmpty():
            return
        earlier = read_ledger(spark, f"{sink}/events", EVENT_COPY).where(F.col("batch") < epoch)
        changes = written(_changes(own, earlier.drop("source", "batch")), "seconds")
        touched = cut_lineage(changes.select("cascade_id").distinct())
        seconds = read_ledger(spark, f"{sink}/seconds", SECOND).where(F.col("batch") <= epoch)
        counts = cut_lineage(seconds.join(touched, "cascade_id", "left_semi").groupBy("cascade_id", "seconds").agg(
            F.sum("k").alias("k")).where(F.col("k") > 0))
        write_batch(fitted_forecasts(counts, touched, ahead), f"{sink}/forecasts", source, epoch)

    writer = event_copies(statuses).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName("live-forecasts").start()


def read_live_forecasts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest forecast of every cascade that has events."""
    columns = [field.split()[0] for field in FORECAST.split(", ")]
    ledger = read_ledger(spark, f"{sink}/forecasts", f"{FORECAST}, batch long")
    latest = ledger.groupBy("cascade_id", "model").agg(F.max_by(F.struct(*columns[2:]), "batch").alias("f"))
    return latest.select("cascade_id", "model", "f.*").where(F.col("n") > 0)
