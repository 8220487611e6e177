"""Capture records: one valid JSON object per status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadcast.functions.times import utc_text


def capture_record(seconds: Column, status_id: Column) -> Column:
    """``{"date":"yyyy-MM-dd HH:mm:ss","seconds":S,"id":I}`` with exact integers."""
    return F.to_json(F.struct(utc_text(seconds).alias("date"), seconds.alias("seconds"), status_id.alias("id")))
