"""Readers of the raw Parquet tables, with times normalized to UTC instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadcast.functions.times import as_instant, utc_wall_clock_to_instant
from spreadcast.runtime import load
from spreadcast.schemas import STATUS


def instants(df: DataFrame, *names: str) -> DataFrame:
    """Replace zone-less timestamp columns (UTC wall clock) by instants."""
    return df.select(*[as_instant(df, c).alias(c) if c in names else F.col(c) for c in df.columns])


def read_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Raw statuses of the data folder ``root``, with ``fetched_at`` as an instant."""
    df = load(spark, root, "statuses")
    return instants(df, "fetched_at").select(*STATUS.fieldNames())


def read_statuses_json(spark: SparkSession, path: str) -> DataFrame:
    """Archived search responses stored as JSON lines, read with the declared schema.

    64-bit ids are read as longs directly from the text, so they stay exact.
    """
    return spark.read.schema(STATUS).option("mode", "PERMISSIVE").json(path)


def read_archived_responses(spark: SparkSession, path: str) -> DataFrame:
    """Search responses archived as JSON lines, with the lines that can't be read.

    ``malformed`` holds a line as written when it is no complete JSON object or a field has
    another type than declared, else null.  ``fetched_at`` is UTC text.
    """
    fields = [T.StructField(f.name, T.StringType()) if f.name == "fetched_at" else f for f in STATUS]
    schema = T.StructType([*fields, T.StructField("malformed", T.StringType())])
    rows = spark.read.schema(schema).option("columnNameOfCorruptRecord", "malformed").json(path)
    return rows.withColumn("fetched_at", utc_wall_clock_to_instant(F.col("fetched_at").try_cast("timestamp_ntz")))


def read_searches(spark: SparkSession, root: str) -> DataFrame:
    return instants(load(spark, root, "searches"), "started_at")


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "posts")
