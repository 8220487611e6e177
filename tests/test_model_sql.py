"""Model jobs against their reference SQL (Poisson as ten unrolled rounds)."""

import os

import pytest

from spreadcast.plans import model_jobs as M
from spreadcast.plans import model_sql as Q
from spreadcast.plans import status_jobs as S
from tests.oracle import assert_same, duck

CASES = [
    ("fit_poisson", Q.FIT_POISSON_SQL),
    ("fit_poisson_global", Q.FIT_POISSON_GLOBAL_SQL),
    ("fit_linear_global", Q.FIT_LINEAR_GLOBAL_SQL),
    ("score_holdout", Q.SCORE_HOLDOUT_SQL),
    ("holdout_metrics", Q.HOLDOUT_METRICS_SQL),
    ("prediction_pairs", Q.PREDICTION_PAIRS_SQL),
    ("named_metric", Q.NAMED_METRIC_SQL),
    ("forecast_counts", Q.FORECAST_COUNTS_SQL),
    ("status_holdout_backtest", Q.STATUS_HOLDOUT_BACKTEST_SQL),
    ("best_model_per_cascade", Q.BEST_MODEL_PER_CASCADE_SQL),
    ("poisson_standard_errors", Q.POISSON_STANDARD_ERRORS_SQL),
    ("poisson_goodness_of_fit", Q.POISSON_GOODNESS_OF_FIT_SQL),
    ("poisson_deviance_residuals", Q.POISSON_DEVIANCE_RESIDUALS_SQL),
    ("feature_vectors", Q.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    job = getattr(M, name, None) or getattr(S, name)
    assert_same(job(spark, root), duck(root, sql), rel=1e-6, abs_tol=1e-9)
