"""Jobs over tracked searches, summaries of cascades, capture logs and date lists."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spreadcast.functions.times import utc_text
from spreadcast.operators import capture as K
from spreadcast.operators import searches as Q
from spreadcast.operators import statuses as S
from spreadcast.operators import summaries as M
from spreadcast.operators.curves import rebased_times as rebase
from spreadcast.plans.status_jobs import load_events
from spreadcast.runtime import load, work_path
from spreadcast.sources.sinks import write_table
from spreadcast.sources.tables import read_posts, read_searches, read_statuses


def _both(spark: SparkSession, root: str):
    return read_statuses(spark, root), read_searches(spark, root)


def phrase_matches(spark, root):
    return Q.phrase_matches(*_both(spark, root))


def statuses_after_cursor(spark, root):
    return Q.statuses_after_cursor(*_both(spark, root))


def statuses_up_to_bound(spark, root):
    return Q.statuses_up_to_bound(*_both(spark, root))


def poll_matches(spark, root):
    """Batch form of what the poll stream accepts: one row per (search_id, id)."""
    return Q.search_matches(*_both(spark, root), mode="poll")


def running_cursor(spark, root):
    statuses, searches = _both(spark, root)
    return Q.running_cursor(Q.search_matches(statuses, searches, "poll"), searches)


def search_high_water_marks(spark, root):
    statuses, searches = _both(spark, root)
    return Q.search_high_water_marks(Q.search_matches(statuses, searches, "poll"), searches)


def search_yield(spark, root):
    statuses, searches = _both(spark, root)
    return Q.search_yield(searches, Q.phrase_matches(statuses, searches), S.rate_limit_errors(statuses))


def search_overlap(spark, root):
    return Q.search_overlap(*_both(spark, root))


def trending_posts(spark, root):
    return M.trending_posts(load_events(spark, root))


def cascade_summary(spark, root):
    return M.cascade_summary(load_events(spark, root), read_posts(spark, root))


def top_cascades(spark, root):
    return M.top_cascades(load_events(spark, root), read_posts(spark, root))


def approx_distinct_resharers(spark, root):
    return M.approx_distinct_resharers(load_events(spark, root, materialize=False))


def approx_delay_quantiles(spark, root):
    return M.approx_delay_quantiles(rebase(load_events(spark, root)))


def growth_checkpoints(spark, root):
    return M.growth_checkpoints(load_events(spark, root))


def arrival_counter(spark, root):
    return M.arrival_counter(load_events(spark, root))


def latest_reshares_report(spark, root):
    return M.latest_reshares_report(load_events(spark, root), read_posts(spark, root))


def capture_log_recovery(spark, root):
    """Typed records from the capture logs; unparsable lines go to a rejects table."""
    lines = load(spark, root, "capture_lines")
    base = work_path(spark, "capture-recovery")
    write_table(K.capture_rejects(lines), f"{base}/rejects")
    return write_table(K.capture_records(lines), f"{base}/records")


def capture_clock_skew(spark, root):
    return K.capture_clock_skew(load(spark, root, "capture_lines"))


def capture_log_curves(spark, root):
    return K.capture_log_curves(K.capture_records(load(spark, root, "capture_lines")))


def date_series_plot(spark, root):
    return K.date_series_points(load(spark, root, "date_series"))


def poller_capture_records(spark, root):
    """Numbered capture records of the poll matches, as the poller would append them."""
    numbered = Q.numbered_matches(Q.search_matches(*_both(spark, root), mode="poll"))
    return numbered.select("search_id", utc_text(F.col("seconds")).alias("date"), "seconds", "id", "count")
