"""Forecast jobs against reference SQL, dense searches and simulated cascades."""

import os

import numpy as np
import pytest

from spreadcast.models.leveling import fit_leveling
from spreadcast.models.sizes import size_ranges
from spreadcast.plans import forecast_jobs as J
from spreadcast.plans import forecast_sql as Q
from spreadcast.plans.model_jobs import holdout_metrics
from tests.oracle import assert_same, duck

CASES = [
    ("size_from_early_count", Q.SIZE_FROM_EARLY_COUNT_SQL),
    ("early_forecast_backtest", Q.EARLY_FORECAST_BACKTEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(J, name)(spark, root), duck(root, sql), rel=1e-6)


def explained(x, y, half_time):
    """Share of the squares that the best curve with each half time explains."""
    g = x[:, None] / (x[:, None] + half_time)
    return (y @ g) ** 2 / ((g * g).sum(axis=0) * (y @ y))


def test_leveling_fit_equals_a_dense_search(spark):
    draw = np.random.default_rng(4)
    curves = {
        1: np.arange(40) * 50.0,                            # no sign of levelling off: the longest half time
        2: np.array([0, 1, 1, 2, 2, 2, 90_000, 90_001.0]),  # all at once, then a pause: the shortest one
        3: np.array([0, 5, 5, 9.0]),                        # too few places
        4: np.concatenate([draw.exponential(2000, 300), 60_000 + draw.exponential(900, 500)]),  # two waves
        **{k: draw.exponential(10 ** draw.uniform(0.5, 5), draw.integers(5, 200)).round() for k in range(5, 30)},
    }
    rows = [(k, float(x), float(n)) for k, times in curves.items() for n, x in enumerate(np.sort(times))]
    found = fit_leveling(spark.createDataFrame(rows, "id long, x double, y double"), "id", "x", "y").collect()
    assert sorted(r.id for r in found) == sorted(curves)
    for r in found:
        x, y = np.sort(curves[r.id]), np.arange(len(curves[r.id]), dtype=float)
        assert r.n == len(x)
        if len(set(x)) < 4:
            assert (r.status, r.final_size, r.half_time, r.explained) == ("too_few_rows", None, None, None)
            continue
        best = explained(x, y, np.exp(np.linspace(0, np.log(100 * x[-1]), 20_001))).max()
        own = 1 - ((y - r.final_size * x / (x + r.half_time)) ** 2).sum() / (y @ y)
        assert r.status == "ok" and own == pytest.approx(r.explained, abs=1e-9) and own > best - 1e-6
        assert 1 - 1e-9 <= r.half_time <= 100 * x[-1] * (1 + 1e-9)


def test_curves_that_level_off_forecast_better_than_lines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    leveling = {r.cascade_id: r for r in J.leveling_growth_backtest(spark, root).collect()}
    others = {(r.cascade_id, r.model): r.rmse for r in holdout_metrics(spark, root).collect()}
    scored = [k for k, r in leveling.items() if r.rmse is not None]
    assert len(scored) > 50 and all(leveling[k].n_test > 0 for k in scored)
    medians = [np.median([others[k, model] for k in scored if others.get((k, model)) is not None]) for model in ("linear", "poisson")]
    assert np.median([leveling[k].rmse for k in scored]) < min(medians)


def test_ranges_hold_four_outcomes_of_five(spark):
    draw = np.random.default_rng(5)
    early = np.maximum(1, draw.pareto(0.7, 12_000) * 3).astype(int)
    final = early + draw.poisson(early * draw.gamma(20, 1 / 25, len(early)))
    rows = [(k, int(a), int(b), "test" if k % 3 == 0 else "train") for k, (a, b) in enumerate(zip(early, final))]
    outcomes = spark.createDataFrame(rows, "cascade_id long, n_early long, n_final long, split string")
    found = size_ranges(outcomes).toPandas()
    assert len(found) == 4000 and (found.lower >= found.n_early).all() and (found.upper >= found.lower).all()
    held = (found.lower <= found.n_final) & (found.n_final <= found.upper)
    for some in (found.n_early.between(5, 19), found.n_early.between(20, 99), found.n_early >= 100):
        assert 0.75 < held[some].mean() < 0.87
    # With few older cascades, all of them teach together.
    few = size_ranges(outcomes.where("cascade_id < 30")).collect()
    assert len(few) == 10 and len({round(r.upper / r.n_early, 9) for r in few}) == 1
    assert size_ranges(outcomes.limit(0)).collect() == []
