"""Status and curve jobs against their reference SQL, on the sf0.01 and odd tables."""

import os

import pytest

from spreadcast.plans import model_jobs as M
from spreadcast.plans import status_jobs as J
from spreadcast.plans import status_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    ("normalize_statuses", Q.NORMALIZE_STATUSES_SQL),
    ("rejected_statuses", Q.REJECTED_STATUSES_SQL),
    ("status_archive_scan", Q.STATUS_ARCHIVE_SCAN_SQL),
    ("parse_created_at", Q.PARSE_CREATED_AT_SQL),
    ("distinct_statuses", Q.DISTINCT_STATUSES_SQL),
    ("valid_statuses", Q.VALID_STATUSES_SQL),
    ("rate_limit_errors", Q.RATE_LIMIT_ERRORS_SQL),
    ("error_code_summary", Q.ERROR_CODE_SUMMARY_SQL),
    ("status_projection", Q.STATUS_PROJECTION_SQL),
    ("reshares_of_posts", Q.RESHARES_OF_POSTS_SQL),
    ("late_arrivals", Q.LATE_ARRIVALS_SQL),
    ("format_capture_dates", Q.FORMAT_CAPTURE_DATES_SQL),
    ("epoch_seconds", Q.EPOCH_SECONDS_SQL),
    ("day_numbers", Q.DAY_NUMBERS_SQL),
    ("capture_records_json", Q.CAPTURE_RECORDS_JSON_SQL),
    ("build_curves", Q.BUILD_CURVES_SQL),
    ("cumulative_counts", Q.CUMULATIVE_COUNTS_SQL),
    ("rebased_times", Q.REBASED_TIMES_SQL),
    ("cascade_time_bounds", Q.CASCADE_TIME_BOUNDS_SQL),
    ("attach_time_bounds", Q.ATTACH_TIME_BOUNDS_SQL),
    ("split_cutoffs", Q.SPLIT_CUTOFFS_SQL),
    ("split_assignment", Q.SPLIT_ASSIGNMENT_SQL),
    ("train_rows", Q.TRAIN_ROWS_SQL),
    ("holdout_rows", Q.HOLDOUT_ROWS_SQL),
    ("split_counts", Q.SPLIT_COUNTS_SQL),
    ("same_second_ranks", Q.SAME_SECOND_RANKS_SQL),
    ("latest_reshares", Q.LATEST_RESHARES_SQL),
    ("latest_split_rows", Q.LATEST_SPLIT_ROWS_SQL),
    ("linear_holdout_slice", Q.LINEAR_HOLDOUT_SLICE_SQL),
    ("fit_linear", Q.FIT_LINEAR_SQL),
    ("training_metrics", Q.TRAINING_METRICS_SQL),
    ("linear_residuals", Q.LINEAR_RESIDUALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    job = getattr(J, name, None) or getattr(M, name)
    assert_same(job(spark, root), duck(root, sql), rel=1e-7)


def test_curve_time_order_is_ordered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    assert_same(J.curve_time_order(spark, root), duck(root, Q.CURVE_TIME_ORDER_SQL), ordered=True)
