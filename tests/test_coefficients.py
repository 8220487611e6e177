"""Coefficient and history tables against the fits they report."""

import os

import numpy as np
import pytest

from spreadcast.plans import model_jobs as M
from tests import brute_models as B


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def curves(spark, root):
    """Elapsed seconds, counts and splits of every cascade."""
    rows = M.labelled_curve(spark, root).toPandas().sort_values(["cascade_id", "cum_count"])
    return {k: (own.elapsed.to_numpy(float), own.cum_count.to_numpy(), own.split.to_numpy()) for k, own in rows.groupby("cascade_id")}


def test_coefficients_equal_those_of_single_fits(spark, root, curves):
    found = {(r.cascade_id, r.model, r.term): r for r in M.model_coefficients(spark, root).collect()}
    expected = {}
    for k, (x, y, split) in curves.items():
        train = split == "train"
        for model, fit in (("linear", B.linear(x[train], y[train])), ("poisson", B.poisson(x[train], y[train])), ("quadratic", B.quadratic(x, y))):
            for term, value in zip(("intercept", "coef_1", "coef_2"), fit[1:3] if model != "quadratic" else fit[1:]):
                if value is not None:
                    expected[k, model, term] = value
    assert set(found) == set(expected)
    days = {"intercept": 1, "coef_1": 86400, "coef_2": 86400**2}
    for key, r in found.items():
        assert r.value == pytest.approx(expected[key], rel=1e-5, abs=1e-9)
        assert r.per_day == pytest.approx(r.value * days[key[2]], rel=1e-12)


def test_history_ends_with_the_fit_and_its_objective(spark, root, curves):
    last = {}
    for r in M.training_history(spark, root).orderBy("iteration").collect():
        assert r.iteration == (last[r.cascade_id].iteration + 1 if r.cascade_id in last else 0)
        last[r.cascade_id] = r
    assert last
    for k, r in last.items():
        x, y, split = curves[k]
        x, y = x[split == "train"], y[split == "train"]
        _, intercept, slope, rounds = B.poisson(x, y)
        assert r.iteration == rounds and (r.intercept, r.slope) == pytest.approx((intercept, slope), rel=1e-5, abs=1e-9)
        mean = r.intercept + r.slope * x
        assert r.objective == pytest.approx(np.mean(np.exp(mean) - y * mean) + B.REG / 2 * r.slope**2, rel=1e-6)
