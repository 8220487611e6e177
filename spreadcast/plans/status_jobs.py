"""Jobs over the raw statuses table: events, curves, splits and growth models.

Each public function takes a session and the folder holding the tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadcast.functions.records import capture_record
from spreadcast.functions.times import day_number as day_number_of
from spreadcast.functions.times import utc_text
from spreadcast.operators import curves as C
from spreadcast.operators import statuses as S
from spreadcast.models.scoring import regression_metrics
from spreadcast.plans.backtest import Backtest, backtest_table, run_backtest
from spreadcast.runtime import work_path
from spreadcast.sources.sinks import write_table
from spreadcast.sources.tables import read_archived_responses, read_posts, read_statuses


def load_events(spark: SparkSession, root: str, materialize: bool = True) -> DataFrame:
    """The typed events table derived from the raw statuses.

    With ``materialize`` it is written once and read back, so jobs that use
    the events in several branches scan that table instead of re-validating
    and re-collapsing the raw statuses in each branch.
    """
    events = S.normalize_statuses(read_statuses(spark, root))
    return write_table(events, work_path(spark, "events")) if materialize else events


def labelled_curve(spark: SparkSession, root: str) -> DataFrame:
    """The labelled growth curve of every cascade, written once and read back."""
    curve = C.split_frame(load_events(spark, root)).select(
        "cascade_id", "event_id", "seconds", "elapsed", "cum_count", "split")
    return write_table(curve, work_path(spark, "curve"))


# ---- statuses -------------------------------------------------------------

def normalize_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Validate, parse, collapse copies; writes events and rejects and returns the events."""
    statuses = read_statuses(spark, root)
    base = work_path(spark, "normalize")
    write_table(S.rejected_statuses(statuses), f"{base}/rejects")
    return write_table(S.normalize_statuses(statuses), f"{base}/events")


def archived_events(spark: SparkSession, path: str) -> DataFrame:
    """Events from responses archived as JSON lines under ``path``.

    Malformed lines go to a quarantine table as they are, invalid statuses and error records
    to a rejects table with their reason; neither has a part in any event.
    """
    base = work_path(spark, "response-archive")
    lines = write_table(read_archived_responses(spark, path), f"{base}/lines")
    write_table(lines.where(F.col("malformed").isNotNull()).select(F.col("malformed").alias("line")), f"{base}/quarantine")
    intact = lines.where(F.col("malformed").isNull()).drop("malformed")
    write_table(S.rejected_statuses(intact), f"{base}/rejects")
    return write_table(S.normalize_statuses(intact), f"{base}/events")


def rejected_statuses(spark, root):
    return S.rejected_statuses(read_statuses(spark, root))


def status_archive_scan(spark, root):
    return S.classify_statuses(read_statuses(spark, root))


def parse_created_at(spark, root):
    return S.parse_created_at_values(read_statuses(spark, root))


def distinct_statuses(spark, root):
    return S.distinct_statuses(read_statuses(spark, root))


def valid_statuses(spark, root):
    return S.valid_statuses(read_statuses(spark, root))


def rate_limit_errors(spark, root):
    return S.rate_limit_errors(read_statuses(spark, root))


def error_code_summary(spark, root):
    return S.error_code_summary(read_statuses(spark, root))


def status_projection(spark, root):
    return S.status_projection(read_statuses(spark, root))


def reshares_of_posts(spark, root):
    return S.reshares_of_posts(read_statuses(spark, root), read_posts(spark, root))


def late_arrivals(spark, root):
    return S.late_arrivals(load_events(spark, root, materialize=False))


# ---- per-event time renderings -------------------------------------------

def format_capture_dates(spark, root):
    return load_events(spark, root, materialize=False).select("event_id", utc_text(F.col("seconds")).alias("date"))


def epoch_seconds(spark, root):
    return load_events(spark, root, materialize=False).select("event_id", "seconds")


def day_numbers(spark, root):
    return load_events(spark, root, materialize=False).select("event_id", day_number_of(F.col("seconds")).alias("day_number"))


def capture_records_json(spark, root):
    ev = load_events(spark, root, materialize=False)
    return ev.select("event_id", capture_record(F.col("seconds"), F.col("event_id")).alias("record"))


# ---- curves and splits ----------------------------------------------------

def build_curves(spark, root):
    return C.build_curves(load_events(spark, root))


def cumulative_counts(spark, root):
    return C.cumulative_counts(load_events(spark, root))


def rebased_times(spark, root):
    return C.rebased_times(load_events(spark, root))


def cascade_time_bounds(spark, root):
    return C.cascade_time_bounds(load_events(spark, root, materialize=False))


def attach_time_bounds(spark, root):
    return C.attach_time_bounds(load_events(spark, root))


def split_cutoffs(spark, root):
    return C.split_cutoffs(load_events(spark, root, materialize=False))


def split_assignment(spark, root):
    return C.split_assignment(load_events(spark, root))


def train_rows(spark, root):
    return C.train_rows(load_events(spark, root))


def holdout_rows(spark, root):
    return C.holdout_rows(load_events(spark, root))


def split_counts(spark, root):
    return C.split_counts(load_events(spark, root))


def same_second_ranks(spark, root):
    return C.same_second_ranks(load_events(spark, root))


def latest_reshares(spark, root):
    return C.latest_reshares(load_events(spark, root))


def latest_split_rows(spark, root):
    return C.latest_split_rows(load_events(spark, root))


def curve_time_order(spark, root):
    return C.curve_time_order(load_events(spark, root))


# ---- the holdout backtest -------------------------------------------------

@dataclass
class StatusBacktest:
    events: DataFrame
    curve: DataFrame     # labelled curve rows
    counts: DataFrame    # per cascade: n_train, n_boundary, n_test
    run: Backtest


def status_backtest(spark: SparkSession, root: str, which=("linear", "poisson"),
                    materialize: bool = True) -> StatusBacktest:
    """Events → labelled curve → models fitted on train rows → scored test rows.

    The events and curve tables are written to a fresh folder under the shared
    root and read back, so each is computed once.  With ``materialize`` the
    rejects, models, scored rows and metrics are written there as well.
    """
    statuses = read_statuses(spark, root)
    base = work_path(spark, "backtest")
    if materialize:
        write_table(S.rejected_statuses(statuses), f"{base}/rejects")
    events = write_table(S.normalize_statuses(statuses), f"{base}/events")
    curve = write_table(C.split_frame(events).select(
        "cascade_id", "event_id", "seconds", "elapsed", "cum_count", "split"), f"{base}/curve")
    counts = C.split_counts_of(curve)
    keys = counts.select("cascade_id")
    run = run_backtest(curve, "cascade_id", "elapsed", "cum_count", keys, which)
    if materialize:
        models = write_table(run.models, f"{base}/models")
        scored = write_table(run.scored, f"{base}/scored")
        metrics = write_table(regression_metrics(scored, ["cascade_id", "model"]), f"{base}/metrics")
        run = Backtest(models, scored, metrics)
    return StatusBacktest(events, curve, counts, run)


def status_holdout_backtest(spark, root):
    bt = status_backtest(spark, root)
    table = backtest_table(bt.run, "cascade_id", bt.counts)
    return table.drop("r2_reference")


def linear_holdout_slice(spark, root):
    """For every cascade, how well a line fitted to the first 80% of its lifetime predicts the rest."""
    bt = status_backtest(spark, root, which=("linear",), materialize=False)
    table = backtest_table(bt.run, "cascade_id", bt.counts)
    return table.select(
        "cascade_id", "n_train", "n_test", "intercept",
        (F.col("slope") * F.lit(86400.0)).alias("slope_per_day"),
        "status", "mae", "rmse", "r2",
    )
