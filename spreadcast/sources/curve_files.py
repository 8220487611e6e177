"""Archived growth curves: one ``tweet-<id>.json`` file of JSON lines per cascade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadcast.schemas import CURVE_LINE, TYPED_POINT

_DIGITS = r"^[0-9]+$"


def cascade_key(file_name: Column) -> Column:
    """The file name without a leading ``tweet-`` and a trailing ``.json``."""
    return F.regexp_replace(F.regexp_replace(file_name, r"^tweet-", ""), r"\.json$", "")


def cascade_id_of(key: Column) -> Column:
    """The key as a 64-bit integer when it is all digits and fits, else null."""
    return F.when(key.rlike(_DIGITS), key.try_cast("bigint"))


def with_cascade(points: DataFrame) -> DataFrame:
    """Points with ``cascade_key`` and ``cascade_id`` taken from ``file_name``."""
    df = points.withColumn("cascade_key", cascade_key(F.col("file_name")))
    return df.withColumn("cascade_id", cascade_id_of(F.col("cascade_key")))


def read_curve_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan JSON-lines curve files with a declared schema, naming each row's file.

    Besides plain files, takes folders ``file_name=<name>`` as Spark's partitioned writes make them.
    """
    df = spark.read.schema(T.StructType([*CURVE_LINE, T.StructField("file_name", T.StringType())])).json(path)
    return df.select(F.coalesce("file_name", "_metadata.file_name").alias("file_name"), *CURVE_LINE.fieldNames())


def read_typed_points_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan curve files with the four-column point schema (time widened to 64 bits)."""
    return spark.read.schema(TYPED_POINT).json(path)


def typed_points(points: DataFrame) -> DataFrame:
    """The four declared point fields with their declared types."""
    return points.select(
        F.col("retweet").cast("double"), F.col("like").cast("int"),
        F.col("comments").cast("int"), F.col("date").cast("long"),
    )


def clean_points(points: DataFrame) -> DataFrame:
    """Rows with both a time and a count, identical rows once."""
    return points.where(F.col("date").isNotNull() & F.col("retweet").isNotNull()).distinct()


def set_aside_points(points: DataFrame) -> DataFrame:
    """Rows that cannot enter a curve: a null time or a null count."""
    return points.where(F.col("date").isNull() | F.col("retweet").isNull())
