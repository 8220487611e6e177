"""Raw text files (capture logs, saved date lists) as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, file_column: str = "file", line_column: str = "line") -> DataFrame:
    """Every line of every file under ``path`` with its file name and 1-based line number.

    Each file is read whole (``wholetext``) so line numbers are exact; lines end
    at LF, and a CR before it is dropped.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias(file_column), F.col("value"))
    # A final line break leaves one empty trailing element, which is not a line.
    body = F.regexp_replace(F.col("value"), "\n$", "")
    lines = files.select(file_column, F.posexplode(F.split(body, "\n")).alias("pos", "raw"))
    return lines.select(
        file_column, (F.col("pos") + 1).cast("long").alias("line_no"),
        F.regexp_replace("raw", "\r$", "").alias(line_column),
    )


def read_capture_logs(spark: SparkSession, path: str) -> DataFrame:
    """Capture log files as the ``capture_lines`` table: log_file, line_no, line."""
    return read_text_lines(spark, path, "log_file", "line")


def read_date_series(spark: SparkSession, path: str) -> DataFrame:
    """Saved date lists as the ``date_series`` table: series_file, line_no, created_at."""
    return read_text_lines(spark, path, "series_file", "created_at")
