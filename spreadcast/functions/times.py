"""Date and time column functions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian).
UNIX_EPOCH_DAY_NUMBER = 719163
SECONDS_PER_DAY = 86400

# English three-letter day names accepted at the start of a service date.
_DAY_NAMES = "(?i)^(mon|tue|wed|thu|fri|sat|sun) "


def parse_service_time(col: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss Z yyyy`` to a UTC instant, or null.

    The offset is honoured, the calendar date must exist and the whole string
    must match.  The day name must be an English one but is not checked
    against the date.  Unparsable values give null and never fail the job.
    """
    rest = F.call_function("substring", col, F.lit(5))
    parsed = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(col.rlike(_DAY_NAMES), parsed)


def parse_utc_text(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` written in UTC to an instant, or null."""
    return F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def utc_wall_clock_to_instant(col: Column) -> Column:
    """Read a zone-less timestamp that holds UTC wall-clock time as an instant."""
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.date_part(F.lit("SECOND"), col), F.lit("UTC"),
    )


def as_instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a TIMESTAMP instant; zone-less values are taken as UTC."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return utc_wall_clock_to_instant(F.col(name))
    return F.col(name)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, rounded down, as a long."""
    return F.unix_seconds(ts)


def utc_text(seconds: Column) -> Column:
    """Render epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Built from integer arithmetic, so the session time zone cannot shift it.
    """
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    in_day = seconds - days.cast("long") * SECONDS_PER_DAY
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"),
        (in_day / 3600).cast("int"),
        ((in_day % 3600) / 60).cast("int"),
        (in_day % 60).cast("int"),
    )


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def day_number(seconds: Column) -> Column:
    """Fractional day number with 0001-01-01 00:00 UTC as day 1."""
    return seconds.cast("double") / F.lit(float(SECONDS_PER_DAY)) + F.lit(float(UNIX_EPOCH_DAY_NUMBER))
