"""Lasting numbers for the events of a stream, given the moment they arrive.

An event's number within its cascade is published with the batch it first arrives in and never
changes.  Ids seen before stay in the keyed state store; the last number of each
cascade is the sum of its counts over earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadcast.operators.numbering import number_by_second
from spreadcast.streaming.ledger import batch_path, is_written, read_ledger, run_source, write_batch
from spreadcast.streaming.state import keep_state_on_disk, stream_events

NUMBER = "cascade_id long, event_id long, arrival_n long"
COUNT = "cascade_id long, k long"


def start_arrival_numbers(statuses: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Number every event as it arrives; ``sink`` belongs to this ``checkpoint`` alone.

    A batch that is run again after a failure keeps the numbers it has published.
    """
    keep_state_on_disk(statuses.sparkSession)
    source = run_source("arrivals", checkpoint)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        published = batch_path(f"{sink}/numbers", source, epoch)
        if not is_written(spark, published):
            # The batch's own counts may stand there already if it failed later on.
            before = read_ledger(spark, f"{sink}/counts", f"{COUNT}, batch long").where(F.col("batch") < epoch)
            last = before.groupBy("cascade_id").agg(F.sum("k").alias("last"))
            own = number_by_second(batch.withColumn("second", F.unix_seconds("fetched_at")), "cascade_id", "second",
                                   ["fetched_at", "event_id"], name="own")
            numbers = own.join(last, "cascade_id", "left").select(
                "cascade_id", "event_id", (F.coalesce("last", F.lit(0)) + F.col("own")).alias("arrival_n"))
            write_batch(numbers, f"{sink}/numbers", source, epoch)
        counts = spark.read.schema(NUMBER).parquet(published).groupBy("cascade_id").agg(F.count(F.lit(1)).alias("k"))
        write_batch(counts, f"{sink}/counts", source, epoch)

    first = stream_events(statuses).select("cascade_id", "event_id", "fetched_at").dropDuplicates(["event_id"])
    writer = first.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName("arrival-numbers").start()


def read_arrival_numbers(spark: SparkSession, sink: str) -> DataFrame:
    """Every event with the number it was given, as published."""
    return read_ledger(spark, f"{sink}/numbers", NUMBER).select("cascade_id", "event_id", "arrival_n")
