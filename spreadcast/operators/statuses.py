"""Operators over raw statuses: classification, validation, rejects, dedup, filters.

Raw rows mix reshares, originals, unrelated matches, error records and
withheld statuses, with page repeats and replays.  Every function here is a
projection, a filter or one grouped aggregate, so all of them run with
map-side combining and never gather one status id or one post into a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadcast.functions.times import epoch_seconds, parse_service_time, utc_day

RAW_COLUMNS = ["id", "created_at", "text", "parent_id", "user_id", "search_metadata", "message", "code", "fetched_at"]

# Rate-limit error code of the search service.
RATE_LIMIT_CODE = 88


def is_error_record() -> Column:
    return F.col("id").isNull() & (F.col("message").isNotNull() | F.col("code").isNotNull())


def status_kind() -> Column:
    """'error', 'status', 'withheld' or 'other' for each raw record."""
    return (
        F.when(is_error_record(), "error")
        .when(F.col("id").isNotNull() & F.col("text").isNotNull(), "status")
        .when(F.col("id").isNotNull() & F.col("text").isNull(), "withheld")
        .otherwise("other")
    )


def classify_statuses(statuses: DataFrame) -> DataFrame:
    """Every raw record, unchanged, with its kind."""
    return statuses.select(*RAW_COLUMNS, status_kind().alias("kind"))


def with_parsed_time(statuses: DataFrame) -> DataFrame:
    return statuses.withColumn("ts", parse_service_time(F.col("created_at")))


def reject_reason() -> Column:
    """First reason a raw row cannot become an event input; null for valid rows.

    Expects the ``ts`` column of :func:`with_parsed_time`.
    """
    return (
        F.when(is_error_record(), "error_record")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("ts").isNull(), "bad_created_at")
    )


def rejected_statuses(statuses: DataFrame) -> DataFrame:
    """Raw rows that are not valid statuses, with the first reason they fail."""
    return (
        with_parsed_time(statuses)
        .withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select("id", "created_at", "fetched_at", "reason")
    )


def valid_statuses_parsed(statuses: DataFrame) -> DataFrame:
    """Valid statuses (id, text and a parsable date) with their UTC instant."""
    parsed = with_parsed_time(statuses)
    return parsed.where(F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("ts").isNotNull())


def earliest_copy_key() -> Column:
    """Ordering that picks one copy of a status: earliest fetch, then smallest date,
    then text; remaining ties go to the smallest parent and user id (nulls last)."""
    parts = []
    for c in ("created_at", "text", "parent_id", "user_id"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(F.col("fetched_at"), *parts)


def normalize_statuses(statuses: DataFrame) -> DataFrame:
    """Typed events: one row per valid reshare id, from its earliest-fetched copy.

    The collapse of copies is a single ``groupBy(id)`` whose ``min_by`` combines
    map-side, so a status fetched many times never lands whole in one task.
    """
    valid = valid_statuses_parsed(statuses).where(F.col("parent_id").isNotNull())
    chosen = valid.groupBy("id").agg(
        F.min_by(F.struct("parent_id", "user_id", "ts", "fetched_at"), earliest_copy_key()).alias("c")
    )
    return chosen.select(
        F.col("c.parent_id").alias("cascade_id"),
        F.col("id").alias("event_id"),
        F.col("c.user_id").alias("user_id"),
        F.col("c.ts").alias("ts"),
        epoch_seconds(F.col("c.ts")).alias("seconds"),
        F.col("c.fetched_at").alias("fetched_at"),
    )


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status id: the earliest-fetched copy plus fetch range and copy count."""
    rows = statuses.where(F.col("id").isNotNull())
    agg = rows.groupBy("id").agg(
        F.min_by(F.struct("created_at", "text", "parent_id", "user_id"), earliest_copy_key()).alias("c"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        "id", "c.created_at", "c.text", "c.parent_id", "c.user_id",
        "first_fetched_at", "last_fetched_at", "copies",
    )


def parse_created_at_values(statuses: DataFrame) -> DataFrame:
    """Each distinct non-null date string with its UTC instant (null when unparsable)."""
    values = statuses.where(F.col("created_at").isNotNull()).select("created_at").distinct()
    return values.select("created_at", parse_service_time(F.col("created_at")).alias("ts"))


def status_projection(statuses: DataFrame) -> DataFrame:
    """id, creation date and request metadata of every fetched status."""
    return statuses.where(F.col("id").isNotNull()).select("id", "created_at", "search_metadata")


def valid_statuses(statuses: DataFrame) -> DataFrame:
    """Records that carry text (an empty string counts as present)."""
    return statuses.where(F.col("text").isNotNull()).select("id", "text", "fetched_at")


def rate_limit_errors(statuses: DataFrame) -> DataFrame:
    """Rate-limit error records mixed into the results."""
    cond = F.col("text").isNull() & F.col("message").isNotNull() & (F.col("code") == RATE_LIMIT_CODE)
    return statuses.where(cond).select("message", "code", "parent_id", "fetched_at")


def error_code_summary(statuses: DataFrame) -> DataFrame:
    """Error records per UTC day of fetching and error code."""
    errors = statuses.where(is_error_record())
    return errors.groupBy(utc_day(epoch_seconds(F.col("fetched_at"))).alias("day"), "code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("parent_id").alias("n_posts"),
    )


def reshares_of_posts(statuses: DataFrame, posts: DataFrame) -> DataFrame:
    """Statuses whose parent is a tracked post (a semi join; repeated posts add nothing)."""
    rows = statuses.where(F.col("id").isNotNull() & F.col("parent_id").isNotNull())
    keys = posts.select(F.col("post_id").alias("parent_id")).where(F.col("parent_id").isNotNull())
    return rows.join(keys, "parent_id", "left_semi").select("id", "parent_id", "fetched_at")


def late_arrivals(events: DataFrame, delay_seconds: int = 86400) -> DataFrame:
    """Events fetched more than ``delay_seconds`` after they happened."""
    lag_micros = F.unix_micros("fetched_at") - F.unix_micros("ts")
    lag = F.floor(lag_micros / F.lit(1_000_000)).cast("long")
    return (
        events.withColumn("lag_seconds", lag)
        .where(lag_micros > F.lit(delay_seconds * 1_000_000))
        .select("cascade_id", "event_id", "ts", "fetched_at", "lag_seconds")
    )
