"""Typed points from literal rows written in a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadcast.schemas import TYPED_POINT


def points_from_rows(spark: SparkSession, rows: list) -> DataFrame:
    """A points table (retweet, like, comments, date) from literal tuples or dicts."""
    norm = [
        (r.get("retweet"), r.get("like"), r.get("comments"), r.get("date")) if isinstance(r, dict) else tuple(r)
        for r in rows
    ]
    return spark.createDataFrame(norm, TYPED_POINT)
