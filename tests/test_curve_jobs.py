"""Curve-file jobs against reference SQL and numpy fits."""

import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spreadcast.plans import curve_jobs as J
from spreadcast.plans import curve_sql as Q
from spreadcast.sources.curve_files import read_curve_json, with_cascade
from tests import brute_models as B
from tests.oracle import assert_same, duck

CASES = [
    ("read_curve_files", Q.READ_CURVE_FILES_SQL),
    ("read_typed_points", Q.READ_TYPED_POINTS_SQL),
    ("squared_time", Q.SQUARED_TIME_SQL),
    ("polynomial_features", Q.POLYNOMIAL_FEATURES_SQL),
    ("point_terms", Q.POINT_TERMS_SQL),
    ("libsvm_points", Q.LIBSVM_POINTS_SQL),
    ("curve_file_audit", Q.CURVE_FILE_AUDIT_SQL),
    ("curve_sql_query", Q.CURVE_SQL_QUERY_SQL),
    ("curve_holdout_backtest", Q.CURVE_HOLDOUT_BACKTEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(J, name)(spark, root), duck(root, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curve_backtest_linear_rows(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = J.curve_holdout_backtest(spark, root).where(F.col("model") == "linear")
    assert_same(got, duck(root, Q.CURVE_LINEAR_BACKTEST_SQL), rel=1e-7)


def test_curve_backtest_poisson_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pts = duck(root, "WITH " + Q.CLEAN_CTE + " SELECT file_name, elapsed, retweet, split FROM labelled")
    by = defaultdict(lambda: ([], []))
    for r in pts.itertuples():
        if r.split == "train":
            by[r.file_name][0].append(r.elapsed)
            by[r.file_name][1].append(r.retweet)
    got = {r.file_name: r for r in J.curve_holdout_backtest(spark, root).where("model = 'poisson'").collect()}
    for name, r in got.items():
        status, a, b, _ = B.poisson(*by[name])
        assert r.status == status, name
        if status == "ok":
            assert math.isclose(r.intercept, a, rel_tol=1e-6) and math.isclose(r.slope, b, rel_tol=1e-6)
            ref = B.poisson_diagnostics(*by[name], r.intercept, r.slope)
            assert math.isclose(r.se_slope, ref["se_slope"], rel_tol=1e-8)
            assert r.train_rmse is None


def test_full_fit_models_match_numpy_on_raw_time(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pts = duck(root, "WITH " + Q.CLEAN_CTE + " SELECT file_name, date, retweet FROM clean")
    by = defaultdict(lambda: ([], []))
    for r in pts.itertuples():
        by[r.file_name][0].append(r.date)
        by[r.file_name][1].append(r.retweet)
    got = {(r.file_name, r.model): r for r in J.full_fit_models(spark, root).collect()}
    checked = 0
    for name, (x, y) in by.items():
        q = got[(name, "quadratic")]
        status, a, b1, b2 = B.quadratic(x, y)
        assert q.status == status
        if status == "ok":
            for d in x[:: max(1, len(x) // 10)]:
                mine = q.intercept + q.coef_1 * d + q.coef_2 * d * d
                ref = a + b1 * d + b2 * d * d
                assert math.isclose(mine, ref, rel_tol=1e-6, abs_tol=1e-6), (name, d, mine, ref)
            checked += 1
        p = got[(name, "poisson")]
        status, a, b, _ = B.poisson(x, y)
        assert p.status == status
        if status == "ok":
            for d in x[:: max(1, len(x) // 10)]:
                assert math.isclose(math.exp(p.intercept + p.coef_1 * d), math.exp(a + b * d), rel_tol=1e-6)
    assert checked > 5


def test_curve_json_files_keep_file_names_and_large_dates(spark, tmp_path):
    files = {
        "tweet-1876000000000000001.json": [{"date": 1709251200, "retweet": 0.0}, {"date": 1709251260, "retweet": 1.0, "like": 3}],
        "tweet-1876000000000000002.json": [{"date": 2147483648, "retweet": 0.0}],  # after 2038
        "tweet-abc.json": [{"date": 1709251200, "retweet": None}],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(json.dumps(line) + "\n" for line in lines))
    back = read_curve_json(spark, str(tmp_path))
    got = sorted((r.file_name, r.date, r.retweet, r.like) for r in back.collect())
    exp = sorted((n, line["date"], line.get("retweet"), line.get("like")) for n, ls in files.items() for line in ls)
    assert got == exp
    keyed = {r.file_name: r.cascade_id for r in with_cascade(back).collect()}
    assert keyed["tweet-1876000000000000001.json"] == 1876000000000000001
    assert keyed["tweet-1876000000000000002.json"] == 1876000000000000002
    assert keyed["tweet-abc.json"] is None


def test_curve_sql_query_counts_points_in_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = J.curve_sql_query(spark, root, 1709251200, 1710460800)
    exp = duck(root, "WITH " + Q.CLEAN_CTE + """
      SELECT c.file_name, count(*) AS n_points, min(date) AS first_date, max(date) AS last_date,
             max(retweet) AS last_count, max(t.n) AS n_total
      FROM clean c JOIN (SELECT file_name, count(*) n FROM clean GROUP BY 1) t USING (file_name)
      WHERE date >= 1709251200 AND date < 1710460800 GROUP BY c.file_name""")
    assert_same(got, exp)


def test_json_files_give_the_models_of_the_table(spark, tmp_path):
    # Made-up curves: two that grow, one with a single point, and a broken line.
    curves = {"tweet-1.json": [(100 + 10 * k, float(k)) for k in range(12)],
              "tweet-new.json": [(5 + k * k, float(k)) for k in range(9)], "tweet-3.json": [(7, 0.0)]}
    rows = [(name, d, r, None, None) for name, points in curves.items() for d, r in points]
    table = spark.createDataFrame(rows, "file_name string, date long, retweet double, like int, comments int")
    plain, parts = tmp_path / "plain", str(tmp_path / "parts")
    plain.mkdir()
    for name, points in curves.items():
        lines = [json.dumps({"retweet": r, "date": d}) for d, r in points]
        (plain / name).write_text("\n".join([*lines, '{"date": 12']))
    table.write.partitionBy("file_name").json(parts)
    expected = {(r.file_name, r.model): r for r in J.holdout_backtest(table).collect()}
    for path in (str(plain), parts):
        found = J.archived_curve_models(spark, path).collect()
        assert len(found) == 12
        for r in found:
            if r.job == "holdout":
                e = expected[r.file_name, r.model]
                assert (r.n, r.n_test, r.status) == (e.n_train, e.n_test, e.status)
                if r.status == "ok":
                    assert math.isclose(r.coef_1, e.slope, rel_tol=1e-9) and math.isclose(r.rmse, e.rmse, rel_tol=1e-9)


def test_the_label_is_no_feature(spark):
    with pytest.raises(ValueError):
        J.polynomial_terms(spark.createDataFrame([], "retweet double"), ["retweet"], 2)


def test_no_window_holds_a_whole_file(spark, data_dir):
    plan = J.labelled_points(J.curve_points(spark, os.path.join(data_dir, "sf0.001")))._jdf.queryExecution().executedPlan()
    assert "Window" not in plan.toString()
