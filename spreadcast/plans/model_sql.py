"""Reference SQL (DuckDB dialect) for the Poisson and global models and the jobs
built on them.  The Poisson fit is written as its ten rounds, one CTE each."""

from spreadcast.plans.status_sql import CURVE_CTE, LINEAR_FIT_CTE

REG = 0.3
ROUNDS = 10
TOL = 1e-6


def poisson_rounds(source: str, key: str) -> str:
    """CTEs fitting one Poisson model per ``key`` over ``source`` (columns key, x, y).

    Ends with a CTE ``poisson_fit`` (key, n, intercept, slope, status).
    """
    parts = [f"""
pz AS (
  SELECT {key}, count(*) AS n, avg(x) AS mx, avg(ln(greatest(y, 0.1))) AS mz, var_pop(x) AS vx,
    var_pop(ln(greatest(y, 0.1))) AS vz, covar_pop(x, ln(greatest(y, 0.1))) AS cxz
  FROM {source} GROUP BY {key}
),
p0 AS (
  SELECT {key}, n,
    CASE WHEN n < 2 THEN 'too_few_rows' WHEN vx = 0 THEN 'constant_time' END AS pre,
    mz - (CASE WHEN vz = 0 THEN 0.0 ELSE cxz / (vx * (1 + {REG} / sqrt(vz))) END) * mx AS a,
    CASE WHEN vz = 0 THEN 0.0 ELSE cxz / (vx * (1 + {REG} / sqrt(vz))) END AS b,
    false AS done
  FROM pz
)"""]
    for i in range(1, ROUNDS + 1):
        prev = f"p{i - 1}"
        parts.append(f"""
s{i} AS (
  SELECT {key}, sum(w) AS W, sum(w * x) AS swx, sum(w * x * x) AS swxx, sum(w * z) AS swz, sum(w * x * z) AS swxz,
    any_value(a) AS a0, any_value(b) AS b0
  FROM (
    SELECT t.{key}, t.x, q.a, q.b, exp(q.a + q.b * t.x) AS w,
      q.a + q.b * t.x + t.y / exp(q.a + q.b * t.x) - 1 AS z
    FROM {source} t JOIN {prev} q USING ({key})
    WHERE q.pre IS NULL AND NOT q.done
  ) GROUP BY {key}
),
u{i} AS (
  SELECT {key}, a0, b0,
    (swxz / W - (swx / W) * (swz / W)) / (swxx / W - (swx / W) * (swx / W) + {REG}) AS bn
  FROM s{i}
),
p{i} AS (
  SELECT p.{key}, p.n, p.pre,
    CASE WHEN u.bn IS NOT NULL THEN s.swz / s.W - u.bn * s.swx / s.W ELSE p.a END AS a,
    CASE WHEN u.bn IS NOT NULL THEN u.bn ELSE p.b END AS b,
    p.done OR (u.bn IS NOT NULL AND greatest(abs(s.swz / s.W - u.bn * s.swx / s.W - u.a0), abs(u.bn - u.b0)) < {TOL}) AS done
  FROM {prev} p LEFT JOIN u{i} u USING ({key}) LEFT JOIN s{i} s USING ({key})
)""")
    parts.append(f"""
poisson_fit AS (
  SELECT {key}, n,
    CASE WHEN pre IS NULL THEN a END AS intercept, CASE WHEN pre IS NULL THEN b END AS slope,
    coalesce(pre, CASE WHEN done THEN 'ok' ELSE 'not_converged' END) AS status
  FROM p{ROUNDS}
)""")
    return ",".join(parts)


TRAIN_CTE = CURVE_CTE + """,
cascades AS (SELECT DISTINCT cascade_id FROM curve),
train AS (SELECT cascade_id, elapsed::DOUBLE AS x, cum_count AS y FROM labelled WHERE split = 'train'),""" + \
    poisson_rounds("train", "cascade_id") + """,
poisson_model AS (
  SELECT c.cascade_id, 'poisson' AS model, coalesce(n, 0) AS n, intercept, slope,
    coalesce(status, 'too_few_rows') AS status
  FROM cascades c LEFT JOIN poisson_fit USING (cascade_id)
)"""

FIT_POISSON_SQL = "WITH " + TRAIN_CTE + "\nSELECT * FROM poisson_model"

FIT_POISSON_GLOBAL_SQL = "WITH " + CURVE_CTE + """,
pooled AS (SELECT 0 AS g, elapsed::DOUBLE AS x, cum_count AS y FROM labelled WHERE split = 'train'),""" + \
    poisson_rounds("pooled", "g") + "\nSELECT n, intercept, slope, status FROM poisson_fit"

FIT_LINEAR_GLOBAL_SQL = "WITH " + CURVE_CTE + """,
m AS (SELECT count(*) AS n, avg(elapsed) AS mx, avg(cum_count) AS my, var_pop(elapsed) AS vx,
        var_pop(cum_count) AS vy, covar_pop(elapsed, cum_count) AS c FROM labelled WHERE split = 'train'),
f AS (SELECT n, mx, my, CASE WHEN n < 2 THEN 'too_few_rows' WHEN vx = 0 THEN 'constant_time' ELSE 'ok' END AS status,
        vx, vy, c FROM m)
SELECT n,
  CASE WHEN status = 'ok' THEN my - mx * (CASE WHEN vy = 0 THEN 0.0 ELSE
    sign(c) * greatest(abs(c) / sqrt(vx) - 0.24, 0) / (sqrt(vx) * (1 + 0.06 / sqrt(vy))) END) END AS intercept,
  CASE WHEN status = 'ok' THEN CASE WHEN vy = 0 THEN 0.0 ELSE
    sign(c) * greatest(abs(c) / sqrt(vx) - 0.24, 0) / (sqrt(vx) * (1 + 0.06 / sqrt(vy))) END END AS slope,
  status
FROM f"""

BOTH_CTE = "WITH " + LINEAR_FIT_CTE.replace("curve AS (", "curve AS (", 1) + """,
train AS (SELECT cascade_id, elapsed::DOUBLE AS x, cum_count AS y FROM labelled WHERE split = 'train'),""" + \
    poisson_rounds("train", "cascade_id") + """,
poisson_model AS (
  SELECT c.cascade_id, 'poisson' AS model, coalesce(n, 0) AS n, intercept, slope,
    coalesce(status, 'too_few_rows') AS status
  FROM cascades c LEFT JOIN poisson_fit USING (cascade_id)
),
models AS (SELECT * FROM linear_model UNION ALL SELECT * FROM poisson_model),
raw AS (
  SELECT l.cascade_id, l.event_id, m.model, l.elapsed, l.cum_count, m.status,
    CASE WHEN m.model = 'poisson' THEN exp(m.intercept + m.slope * l.elapsed) ELSE m.intercept + m.slope * l.elapsed END AS p
  FROM labelled l JOIN models m USING (cascade_id)
  WHERE l.split = 'test' AND m.intercept IS NOT NULL AND m.slope IS NOT NULL
),
scored AS (
  SELECT cascade_id, event_id, model, elapsed, cum_count, status,
    CASE WHEN isfinite(p) THEN p END AS prediction, coalesce(isfinite(p), false) AS finite
  FROM raw
),
metrics AS (
  SELECT cascade_id, model, count(*) AS n_test,
    CASE WHEN bool_and(finite) THEN avg(abs(cum_count - prediction)) END AS mae,
    CASE WHEN bool_and(finite) THEN sqrt(avg((cum_count - prediction) * (cum_count - prediction))) END AS rmse,
    CASE WHEN bool_and(finite) AND var_pop(cum_count) > 0
         THEN 1 - avg((cum_count - prediction) * (cum_count - prediction)) / var_pop(cum_count) END AS r2,
    CASE WHEN bool_and(finite) AND var_pop(prediction) > 0
         THEN 1 - avg((cum_count - prediction) * (cum_count - prediction)) / var_pop(prediction) END AS r2_reference
  FROM scored GROUP BY cascade_id, model
)"""

SCORE_HOLDOUT_SQL = BOTH_CTE + "\nSELECT cascade_id, event_id, model, elapsed, cum_count, prediction, finite FROM scored"

HOLDOUT_METRICS_SQL = BOTH_CTE + "\nSELECT * FROM metrics"

PREDICTION_PAIRS_SQL = BOTH_CTE + """
SELECT cascade_id, event_id, model, prediction, cum_count AS actual FROM scored"""

NAMED_METRIC_SQL = BOTH_CTE + """,
ok AS (SELECT * FROM scored WHERE finite AND status = 'ok'),
agg AS (SELECT model, count(*) AS n, avg(abs(cum_count - prediction)) AS mae,
          avg((cum_count - prediction) * (cum_count - prediction)) AS mse, var_pop(cum_count) AS vy FROM ok GROUP BY model)
SELECT model, 'mae' AS metric, n, mae AS value FROM agg
UNION ALL SELECT model, 'mse', n, mse FROM agg
UNION ALL SELECT model, 'rmse', n, sqrt(mse) FROM agg
UNION ALL SELECT model, 'r2', n, CASE WHEN vy > 0 THEN 1 - mse / vy END FROM agg"""

FORECAST_COUNTS_SQL = BOTH_CTE + """,
h AS (SELECT unnest([86400, 259200, 604800, 2592000])::BIGINT AS horizon),
f AS (
  SELECT cascade_id, model, horizon,
    CASE WHEN model = 'poisson' THEN exp(intercept + slope * horizon) ELSE intercept + slope * horizon END AS v
  FROM models, h WHERE intercept IS NOT NULL AND slope IS NOT NULL
)
SELECT cascade_id, model, horizon, CASE WHEN isfinite(v) THEN v END AS forecast, coalesce(isfinite(v), false) AS finite FROM f"""

STATUS_HOLDOUT_BACKTEST_SQL = BOTH_CTE + """
SELECT m.cascade_id, m.model, c.n_train, c.n_test,
  CASE WHEN m.status IN ('ok', 'not_converged') THEN m.intercept END AS intercept,
  CASE WHEN m.status IN ('ok', 'not_converged') THEN m.slope END AS slope, m.status,
  CASE WHEN c.n_test > 0 AND m.status IN ('ok', 'not_converged') THEN x.mae END AS mae,
  CASE WHEN c.n_test > 0 AND m.status IN ('ok', 'not_converged') THEN x.rmse END AS rmse,
  CASE WHEN c.n_test > 0 AND m.status IN ('ok', 'not_converged') THEN x.r2 END AS r2
FROM models m JOIN counts c USING (cascade_id) LEFT JOIN metrics x USING (cascade_id, model)"""

BEST_MODEL_PER_CASCADE_SQL = BOTH_CTE + """,
ok AS (SELECT x.cascade_id, x.model, x.rmse FROM metrics x JOIN models m USING (cascade_id, model)
       WHERE m.status = 'ok' AND x.rmse IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY cascade_id ORDER BY rmse, model <> 'linear') AS k,
        count(*) OVER (PARTITION BY cascade_id) AS c FROM ok)
SELECT a.cascade_id, a.model AS best_model, a.rmse AS best_rmse, b.rmse AS other_rmse
FROM r a LEFT JOIN r b ON a.cascade_id = b.cascade_id AND b.k = 2 WHERE a.k = 1"""

POISSON_CHECKS_CTE = "WITH " + TRAIN_CTE + """,
pt AS (
  SELECT t.cascade_id, t.x, t.y, m.intercept AS a, m.slope AS b, exp(m.intercept + m.slope * t.x) AS mu
  FROM train t JOIN poisson_model m USING (cascade_id) WHERE m.status = 'ok'
)"""

POISSON_STANDARD_ERRORS_SQL = POISSON_CHECKS_CTE + """,
w AS (SELECT cascade_id, sum(mu) AS W, sum(mu * x) / sum(mu) AS xw, sum(mu * x * x) / sum(mu) AS ex2 FROM pt GROUP BY 1)
SELECT cascade_id, sqrt((1 + xw * xw / (ex2 - xw * xw + 0.3)) / W) AS se_intercept,
  sqrt(1 / (W * (ex2 - xw * xw + 0.3))) AS se_slope
FROM w"""

POISSON_GOODNESS_OF_FIT_SQL = POISSON_CHECKS_CTE + """,
d AS (SELECT *, 2 * ((CASE WHEN y > 0 THEN y * ln(y / mu) ELSE 0 END) - (y - mu)) AS dev,
        avg(y) OVER (PARTITION BY cascade_id) AS ybar FROM pt)
SELECT cascade_id, sum(dev) AS deviance,
  sum(2 * ((CASE WHEN y > 0 THEN y * ln(y / ybar) ELSE 0 END) - (y - ybar))) AS null_deviance,
  1.0 AS dispersion, count(*) - 2 AS df_residual, count(*) - 1 AS df_null,
  4 - 2 * sum(y * ln(mu) - mu - lgamma(y + 1)) AS aic
FROM d GROUP BY cascade_id"""

POISSON_DEVIANCE_RESIDUALS_SQL = POISSON_CHECKS_CTE.replace(
    "SELECT t.cascade_id, t.x, t.y,", "SELECT t.cascade_id, t.event_id, t.x, t.y,").replace(
    "train AS (SELECT cascade_id, elapsed", "train AS (SELECT cascade_id, event_id, elapsed") + """
SELECT cascade_id, event_id,
  sign(y - mu) * sqrt(greatest(2 * ((CASE WHEN y > 0 THEN y * ln(y / mu) ELSE 0 END) - (y - mu)), 0)) AS residual
FROM pt"""

FEATURE_VECTORS_SQL = "WITH " + CURVE_CTE + """
SELECT cascade_id, event_id, cum_count AS label, [elapsed::DOUBLE] AS features_1,
  [elapsed::DOUBLE, elapsed::DOUBLE * elapsed::DOUBLE] AS features_2
FROM labelled WHERE split = 'train'"""
