"""Capture logs written by the collectors, which are not valid JSON.

A record line reads ``{"date" : D, "seconds" : S, "id": I }``, optionally with
``, count C`` before the brace.  ``date`` is true UTC; ``seconds`` carries the
writing host's zone offset, so it is kept only to measure that skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.functions.times import epoch_seconds, parse_utc_text
from spreadcast.operators.numbering import number_by_second

# One capture record, spaces around separators optional.
RECORD_PATTERN = (
    r'^\{\s*"date"\s*:\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*,'
    r'\s*"seconds"\s*:\s*(-?\d+)\s*,'
    r'\s*"id"\s*:\s*(\d+)\s*'
    r'(?:,\s*count\s+(\d+)\s*)?\}$'
)

# The post id inside a log file name such as ``poll-<post_id>-<n>.log``.
LOG_FILE_POST = r"^(?:poll|page)-([0-9]+)-"


def strip_blanks(col):
    """Remove white space (spaces, tabs, line ends) around a value."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parsed fields and ``ok`` when it is a full record."""
    rows = lines.withColumn("_t", strip_blanks(F.col("line"))).where(F.length("_t") > 0)
    m = F.col("_t").rlike(RECORD_PATTERN)

    def grab(i):
        return F.when(m, F.regexp_extract("_t", RECORD_PATTERN, i))
    rows = rows.select(
        "log_file", "line_no", "line",
        parse_utc_text(grab(1)).alias("ts"),
        grab(2).try_cast("bigint").alias("seconds"),
        grab(3).try_cast("bigint").alias("id"),
        F.when(m & (F.regexp_extract("_t", RECORD_PATTERN, 4) != ""), grab(4)).try_cast("bigint").alias("count"),
        m.alias("_shape"),
        F.when(m, F.regexp_extract("_t", RECORD_PATTERN, 4)).alias("_count_text"),
    )
    count_ok = (F.col("_count_text") == "") | F.col("count").isNotNull()
    ok = F.col("_shape") & F.col("ts").isNotNull() & F.col("seconds").isNotNull() & F.col("id").isNotNull() & count_ok
    return rows.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_shape", "_count_text")


def capture_records(lines: DataFrame) -> DataFrame:
    """Recovered records with the host skew ``seconds − epoch(ts)``."""
    rows = parse_capture_lines(lines).where("ok")
    return rows.select(
        "log_file", "line_no", "ts", "seconds", "id", "count",
        (F.col("seconds") - epoch_seconds(F.col("ts"))).alias("skew_seconds"),
    )


def capture_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not valid records, with file and line number."""
    return parse_capture_lines(lines).where(~F.col("ok")).select("log_file", "line_no", "line")


def capture_clock_skew(lines: DataFrame) -> DataFrame:
    """Per log file: lines, records, rejects, distinct skews and the most common skew."""
    parsed = parse_capture_lines(lines).withColumn(
        "skew", F.when(F.col("ok"), F.col("seconds") - epoch_seconds(F.col("ts"))))
    totals = lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("n_lines"))
    counts = parsed.groupBy("log_file").agg(
        F.count_if("ok").alias("n_records"), F.count_if(~F.col("ok")).alias("n_rejects"))
    skews = parsed.where("ok").groupBy("log_file", "skew").agg(F.count(F.lit(1)).alias("_c"))
    per_file = skews.groupBy("log_file").agg(
        F.array_sort(F.collect_list("skew")).alias("skews"),
        F.max_by("skew", F.struct("_c", -F.col("skew"))).alias("host_offset"),
    )
    j = totals.join(counts, "log_file", "left").join(per_file, "log_file", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "log_file", "n_lines", F.coalesce("n_records", zero).alias("n_records"),
        F.coalesce("n_rejects", zero).alias("n_rejects"),
        F.coalesce("skews", F.array().cast("array<bigint>")).alias("skews"), "host_offset",
    )


def capture_log_curves(records: DataFrame) -> DataFrame:
    """Growth curves from recovered records; one point per distinct id of a cascade."""
    rows = records.withColumn("cascade_id", F.regexp_extract("log_file", LOG_FILE_POST, 1).try_cast("bigint"))
    rows = rows.where(F.col("cascade_id").isNotNull())
    ids = rows.groupBy("cascade_id", "id").agg(F.min_by("ts", F.struct("log_file", "line_no")).alias("ts"))
    ids = ids.withColumn("seconds", epoch_seconds(F.col("ts")))
    numbered = number_by_second(ids, "cascade_id", "seconds", ["id"], name="_n")
    return numbered.select(
        "cascade_id", "id", "seconds", (F.col("seconds") - F.col("_first")).alias("elapsed"),
        (F.col("_n") - 1).cast("double").alias("cum_count"),
    )


def date_series_points(series: DataFrame) -> DataFrame:
    """Each saved date list as plotted: day number and cumulative count, oldest = 1."""
    from spreadcast.functions.times import day_number, parse_service_time

    parsed = series.withColumn("ts", parse_service_time(strip_blanks(F.col("created_at"))))
    valid = parsed.where(F.col("ts").isNotNull()).withColumn("seconds", epoch_seconds(F.col("ts")))
    numbered = number_by_second(valid, "series_file", "seconds", [F.col("line_no").desc()], name="n")
    return numbered.select("series_file", "line_no", "ts", day_number(F.col("seconds")).alias("day_number"), "n")
