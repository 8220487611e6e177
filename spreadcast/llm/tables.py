"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadcast.runtime import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The readers of the result start from files that every executor reaches, so
    a lost executor costs its own tasks and nothing before them.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_broadcast(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting and merging.

    Spark judges by compressed bytes what it may broadcast.  Keys compress well, and the table that
    the driver builds of them takes far more memory.
    """
    return df.hint("merge")


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """From now on, rows go to this session's Python workers in batches of ``rows`` at most.

    Spark's own 10,000 suit numbers.  As many texts fill buffers in the executor and in each
    worker, which keeps what it once took.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
