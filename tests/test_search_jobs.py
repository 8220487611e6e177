"""Search, summary, capture-log and date-list jobs against reference SQL."""

import math
import os

import pytest

from spreadcast.plans import search_jobs as J
from spreadcast.plans import search_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    ("phrase_matches", Q.PHRASE_MATCHES_SQL),
    ("statuses_after_cursor", Q.STATUSES_AFTER_CURSOR_SQL),
    ("statuses_up_to_bound", Q.STATUSES_UP_TO_BOUND_SQL),
    ("poll_matches", Q.POLL_MATCHES_SQL),
    ("running_cursor", Q.RUNNING_CURSOR_SQL),
    ("search_high_water_marks", Q.SEARCH_HIGH_WATER_MARKS_SQL),
    ("poller_capture_records", Q.POLLER_CAPTURE_RECORDS_SQL),
    ("search_yield", Q.SEARCH_YIELD_SQL),
    ("search_overlap", Q.SEARCH_OVERLAP_SQL),
    ("trending_posts", Q.TRENDING_POSTS_SQL),
    ("cascade_summary", Q.CASCADE_SUMMARY_SQL),
    ("top_cascades", Q.TOP_CASCADES_SQL),
    ("growth_checkpoints", Q.GROWTH_CHECKPOINTS_SQL),
    ("arrival_counter", Q.ARRIVAL_COUNTER_SQL),
    ("latest_reshares_report", Q.LATEST_RESHARES_REPORT_SQL),
    ("capture_log_recovery", Q.CAPTURE_LOG_RECOVERY_SQL),
    ("capture_clock_skew", Q.CAPTURE_CLOCK_SKEW_SQL),
    ("capture_log_curves", Q.CAPTURE_LOG_CURVES_SQL),
    ("date_series_plot", Q.DATE_SERIES_PLOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(J, name)(spark, root), duck(root, sql), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_resharers_within_five_percent(spark, data_dir, folder):
    from spreadcast.plans.status_sql import EVENTS_CTE
    root = os.path.join(data_dir, folder)
    exact = duck(root, "WITH " + EVENTS_CTE + " SELECT cascade_id, count(*) n, count(DISTINCT user_id) u FROM events GROUP BY 1")
    exact = {r.cascade_id: (r.n, r.u) for r in exact.itertuples()}
    got = J.approx_distinct_resharers(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n, u = exact[r.cascade_id]
        assert r.n_events == n and abs(r.approx_users - u) <= 0.05 * u


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delay_quantiles_positions(spark, data_dir, folder):
    from spreadcast.plans.status_sql import CURVE_CTE
    root = os.path.join(data_dir, folder)
    rows = duck(root, "WITH " + CURVE_CTE + " SELECT cascade_id, list(elapsed ORDER BY elapsed) AS xs FROM curve GROUP BY 1")
    exact = {r.cascade_id: list(r.xs) for r in rows.itertuples()}
    for r in J.approx_delay_quantiles(spark, root).collect():
        xs = exact[r.cascade_id]
        n = len(xs)
        assert r.n_events == n and r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (r, q)
