"""Keyed growth models against one-curve-at-a-time numpy versions."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spreadcast.models import diagnostics as D
from spreadcast.models.fits import linear_models, poisson_models, quadratic_models
from spreadcast.plans import model_jobs as M
from tests import brute_models as B


def close(a, b, rel=1e-6, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


@pytest.fixture(scope="module")
def curves(spark, data_dir):
    lab = M.labelled_curve(spark, os.path.join(data_dir, "sf0.01")).cache()
    rows = lab.collect()
    by = defaultdict(lambda: {"train": ([], []), "all": ([], [])})
    for r in rows:
        by[r.cascade_id]["all"][0].append(r.elapsed)
        by[r.cascade_id]["all"][1].append(r.cum_count)
        if r.split == "train":
            by[r.cascade_id]["train"][0].append(r.elapsed)
            by[r.cascade_id]["train"][1].append(r.cum_count)
    return lab, by


def test_linear_matches_numpy(curves):
    lab, by = curves
    got = {r.cascade_id: r for r in linear_models(lab.where("split = 'train'"), "cascade_id", "elapsed", "cum_count",
                                                  lab.select("cascade_id").distinct()).collect()}
    assert set(got) == set(by)
    for k, d in by.items():
        status, a, b = B.linear(*d["train"])
        assert got[k].status == status
        assert close(got[k].intercept, a) and close(got[k].slope, b, abs_tol=1e-15)


def test_poisson_matches_numpy(curves):
    lab, by = curves
    got = {r.cascade_id: r for r in poisson_models(lab.where("split = 'train'"), "cascade_id", "elapsed", "cum_count",
                                                   lab.select("cascade_id").distinct()).collect()}
    for k, d in by.items():
        status, a, b, _ = B.poisson(*d["train"])
        assert got[k].status == status, k
        if status == "ok":
            assert close(got[k].intercept, a, 1e-6) and close(got[k].slope, b, 1e-6, 1e-14), (k, got[k], a, b)


def test_quadratic_is_the_true_minimum(curves):
    lab, by = curves
    got = {r.cascade_id: r for r in quadratic_models(lab, "cascade_id", "elapsed", "cum_count").collect()}
    checked = 0
    for k, d in list(by.items())[:60]:
        status, a, b1, b2 = B.quadratic(*d["all"])
        assert got[k].status == status
        if status == "ok":
            assert close(got[k].slope, b1, 1e-5, 1e-12) and close(got[k].coef_2, b2, 1e-5, 1e-17), (got[k], b1, b2)
            assert close(got[k].intercept, a, 1e-6, 1e-6)
            checked += 1
    assert checked > 10


def test_poisson_diagnostics_match_numpy(curves):
    lab, by = curves
    train = lab.where("split = 'train'")
    models = poisson_models(train, "cascade_id", "elapsed", "cum_count")
    se = {r.cascade_id: r for r in D.poisson_standard_errors(train, models, "cascade_id").collect()}
    gof = {r.cascade_id: r for r in D.poisson_goodness_of_fit(train, models, "cascade_id").collect()}
    fits = {r.cascade_id: r for r in models.collect()}
    for k, r in list(fits.items())[:60]:
        if r.status != "ok":
            continue
        ref = B.poisson_diagnostics(*by[k]["train"], r.intercept, r.slope)
        assert close(se[k].se_slope, ref["se_slope"], 1e-8) and close(se[k].se_intercept, ref["se_intercept"], 1e-8)
        assert close(gof[k].deviance, ref["deviance"], 1e-7, 1e-7)
        assert close(gof[k].null_deviance, ref["null_deviance"], 1e-7, 1e-7)
        assert close(gof[k].aic, ref["aic"], 1e-9, 1e-6)


def test_global_fits_pool_all_train_rows(curves):
    lab, by = curves
    xs, ys = [], []
    for d in by.values():
        xs += d["train"][0]
        ys += d["train"][1]
    train = lab.where("split = 'train'")
    lin = linear_models(train, None, "elapsed", "cum_count").collect()[0]
    status, a, b = B.linear(xs, ys)
    assert lin.n == len(xs) and lin.status == status and close(lin.intercept, a) and close(lin.slope, b)
    pois = poisson_models(train, None, "elapsed", "cum_count").collect()[0]
    status, a, b, _ = B.poisson(xs, ys)
    assert pois.status == status and close(pois.intercept, a, 1e-6) and close(pois.slope, b, 1e-6)


def test_degenerate_cascades_do_not_stop_the_job(spark):
    rows = [
        # single event, zero span
        (1, 10, 0, 0.0, "boundary"),
        # constant time: all train rows share one elapsed value
        (2, 20, 0, 0.0, "train"), (2, 21, 0, 1.0, "train"), (2, 22, 0, 2.0, "train"), (2, 23, 100, 3.0, "test"),
        # constant label
        (3, 30, 0, 5.0, "train"), (3, 31, 10, 5.0, "train"), (3, 32, 20, 5.0, "train"), (3, 33, 100, 5.0, "test"),
        # healthy cascade
        (4, 40, 0, 0.0, "train"), (4, 41, 20, 1.0, "train"), (4, 42, 40, 2.0, "train"), (4, 43, 60, 3.0, "train"),
        (4, 44, 80, 4.0, "boundary"), (4, 45, 100, 5.0, "test"),
    ]
    lab = spark.createDataFrame(rows, "cascade_id long, event_id long, elapsed long, cum_count double, split string")
    keys = lab.select("cascade_id").distinct()
    train = lab.where("split = 'train'")
    lin = {r.cascade_id: r for r in linear_models(train, "cascade_id", "elapsed", "cum_count", keys).collect()}
    assert lin[1].status == "too_few_rows" and lin[1].n == 0 and lin[1].slope is None
    assert lin[2].status == "constant_time" and lin[2].intercept is None
    assert lin[3].status == "ok" and lin[3].slope == 0.0 and lin[3].intercept == 5.0
    assert lin[4].status == "ok"
    pois = {r.cascade_id: r for r in poisson_models(train, "cascade_id", "elapsed", "cum_count", keys).collect()}
    assert pois[1].status == "too_few_rows" and pois[2].status == "constant_time"
    assert pois[4].status in ("ok", "not_converged")
    quad = {r.cascade_id: r for r in quadratic_models(lab, "cascade_id", "elapsed", "cum_count", keys).collect()}
    assert quad[1].status == "too_few_rows"
    assert quad[3].slope == 0.0 and quad[3].coef_2 == 0.0 and quad[3].intercept == 5.0


def test_log_gamma_expression(spark):
    from spreadcast.functions.special import log_factorial
    values = [0.0, 1.0, 2.0, 3.5, 7.0, 10.0, 100.0, 12345.0, 1e9]
    df = spark.createDataFrame([(v,) for v in values], "y double")
    got = [r[0] for r in df.select(log_factorial(F.col("y"))).collect()]
    for v, g in zip(values, got):
        assert close(g, math.lgamma(v + 1), 1e-11, 1e-11), (v, g)


def test_quadratic_holdout_metrics_match_numpy(spark, data_dir, curves):
    import numpy as np

    lab, by = curves
    got = {r.cascade_id: r for r in M.quadratic_holdout_metrics(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert set(got) == set(by)
    test_rows = defaultdict(lambda: ([], []))
    for r in lab.where("split = 'test'").collect():
        test_rows[r.cascade_id][0].append(r.elapsed)
        test_rows[r.cascade_id][1].append(r.cum_count)
    checked = 0
    for k, d in by.items():
        status, a, b1, b2 = B.quadratic(*d["train"])
        assert got[k].status == status
        x, y = (np.array(v, float) for v in test_rows[k])
        if status != "ok" or len(x) == 0:
            assert got[k].mae is None
            continue
        p = a + b1 * x + b2 * x * x
        assert close(got[k].mae, float(np.mean(np.abs(y - p))), 1e-5, 1e-6)
        assert close(got[k].rmse, float(np.sqrt(np.mean((y - p) ** 2))), 1e-5, 1e-6)
        checked += 1
    assert checked > 10


def test_poisson_significance_matches_math_erfc(spark, data_dir):
    rows = M.poisson_significance(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and {r.term for r in rows} == {"intercept", "slope"}
    for r in rows:
        assert close(r.t_value, r.estimate / r.se, 1e-12)
        assert close(r.p_value, math.erfc(abs(r.t_value) / math.sqrt(2)), 1e-12, 1e-300)
        assert 0.0 <= r.p_value <= 1.0


def test_high_counts_fit_like_low_ones(spark):
    from spreadcast.models.fits import linear_models, quadratic_models

    rows = [(base, float(10 * k), float(base + k + k % 2)) for base in (0, 10_000_000) for k in range(6)]
    points = spark.createDataFrame(rows, "c long, x double, y double")
    for fit in (linear_models, quadratic_models):
        low, high = fit(points, "c", "x", "y").orderBy("c").collect()
        assert low.slope != 0 and abs(high.slope / low.slope - 1) < 1e-6


def test_metrics_between_any_two_columns(spark):
    from spreadcast.models.scoring import column_metrics

    rows = spark.createDataFrame([(1, 1.0, 2.0), (1, 3.0, 3.0), (1, None, 9.0), (2, 4.0, 1.0), (3, None, None)], "k int, a double, b double")
    choices = [("a", "b", m) for m in ("mae", "mse", "rmse", "r2")]
    found = {(r.k, r.metric): (r.n, r.value) for r in column_metrics(rows, ["k"], choices).collect()}
    assert [found[1, m] for m in ("mae", "mse", "r2")] == [(2, 0.5), (2, 0.5), (2, 0.5)]
    assert abs(found[1, "rmse"][1] - 0.5**0.5) < 1e-12
    assert found[2, "r2"] == (1, None) and found[2, "mae"] == (1, 3.0) and found[3, "mse"] == (0, None)
