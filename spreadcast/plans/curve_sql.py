"""Reference SQL (DuckDB dialect) for the curve-file jobs, over a ``curve_points`` view."""

CLEAN_CTE = r"""
clean AS (SELECT DISTINCT * FROM curve_points WHERE date IS NOT NULL AND retweet IS NOT NULL),
rebased AS (
  SELECT *, date - min(date) OVER (PARTITION BY file_name) AS elapsed FROM clean
),
labelled AS (
  SELECT *, CASE WHEN 5 * elapsed < 4 * max(elapsed) OVER (PARTITION BY file_name) THEN 'train'
                 WHEN 5 * elapsed > 4 * max(elapsed) OVER (PARTITION BY file_name) THEN 'test'
                 ELSE 'boundary' END AS split
  FROM rebased
)"""

READ_CURVE_FILES_SQL = r"""
SELECT file_name, k AS cascade_key,
  CASE WHEN regexp_matches(k, '^[0-9]+$') THEN TRY_CAST(k AS BIGINT) END AS cascade_id, date, retweet
FROM (SELECT *, regexp_replace(regexp_replace(file_name, '^tweet-', ''), '\.json$', '') AS k FROM curve_points)"""

READ_TYPED_POINTS_SQL = "SELECT retweet, \"like\", comments, date FROM curve_points"

SQUARED_TIME_SQL = "WITH " + CLEAN_CTE + r"""
SELECT file_name, date, retweet, date::DOUBLE * date::DOUBLE AS date2 FROM clean"""

POLYNOMIAL_FEATURES_SQL = r"""
SELECT file_name, retweet,
  [date::DOUBLE, date::DOUBLE * date::DOUBLE, "like"::DOUBLE, date::DOUBLE * "like"::DOUBLE,
   "like"::DOUBLE * "like"::DOUBLE] AS expanded
FROM curve_points WHERE date IS NOT NULL AND "like" IS NOT NULL"""

LIBSVM_POINTS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT retweet AS label, [elapsed::DOUBLE, elapsed::DOUBLE * elapsed::DOUBLE] AS features FROM rebased"""

CURVE_FILE_AUDIT_SQL = r"""
WITH sizes AS (
  SELECT file_name, count(*) AS n_rows,
    count(*) FILTER (WHERE date IS NULL OR retweet IS NULL) AS n_null
  FROM curve_points GROUP BY file_name
),
d AS (SELECT DISTINCT * FROM curve_points),
nd AS (SELECT file_name, count(*) AS n_distinct FROM d GROUP BY file_name),
p AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY date, retweet) - 1 AS pos
  FROM d WHERE date IS NOT NULL AND retweet IS NOT NULL
),
pf AS (
  SELECT file_name, count(*) AS n_points, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (WHERE retweet <> pos) AS bad
  FROM p GROUP BY file_name
)
SELECT s.file_name, n_rows, n_rows - n_distinct AS n_copies, n_null, coalesce(n_points, 0) AS n_points,
  first_date, last_date,
  CASE WHEN coalesce(n_points, 0) = 0 THEN 'empty' WHEN n_points = 1 THEN 'single_point'
       WHEN first_date = last_date THEN 'zero_span' WHEN bad > 0 THEN 'bad_counts' ELSE 'ok' END AS status
FROM sizes s JOIN nd USING (file_name) LEFT JOIN pf USING (file_name)"""

# The linear half of the curve holdout backtest.
CURVE_LINEAR_BACKTEST_SQL = "WITH " + CLEAN_CTE + r""",
files AS (SELECT DISTINCT file_name FROM labelled),
m AS (
  SELECT file_name, count(*) AS n, avg(elapsed) AS mx, avg(retweet) AS my,
    var_pop(elapsed) AS vx, var_pop(retweet) AS vy, covar_pop(elapsed, retweet) AS c
  FROM labelled WHERE split = 'train' GROUP BY file_name
),
s AS (
  SELECT f.file_name, mx, my, vx, vy, c,
    CASE WHEN coalesce(n, 0) < 2 THEN 'too_few_rows' WHEN vx = 0 THEN 'constant_time' ELSE 'ok' END AS status
  FROM files f LEFT JOIN m USING (file_name)
),
fit AS (
  SELECT file_name, status,
    CASE WHEN status = 'ok' THEN CASE WHEN vy = 0 THEN 0.0 ELSE
      sign(c) * greatest(abs(c) / sqrt(vx) - 0.24, 0) / (sqrt(vx) * (1 + 0.06 / sqrt(vy))) END END AS slope,
    mx, my
  FROM s
),
model AS (SELECT file_name, status, my - slope * mx AS intercept, slope FROM fit),
counts AS (
  SELECT file_name, count(*) FILTER (WHERE split = 'train') AS n_train,
    count(*) FILTER (WHERE split = 'test') AS n_test FROM labelled GROUP BY file_name
),
scored AS (
  SELECT l.file_name, l.retweet AS y, m.intercept + m.slope * l.elapsed AS p
  FROM labelled l JOIN model m USING (file_name) WHERE l.split = 'test' AND m.slope IS NOT NULL
),
met AS (
  SELECT file_name, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
    CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
    CASE WHEN var_pop(p) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(p) END AS r2_reference
  FROM scored GROUP BY file_name
),
train_fit AS (
  SELECT file_name, sqrt(avg(power(l.retweet - (intercept + slope * elapsed), 2))) AS train_rmse,
    CASE WHEN var_pop(l.retweet) > 0
         THEN 1 - avg(power(l.retweet - (intercept + slope * elapsed), 2)) / var_pop(l.retweet) END AS train_r2
  FROM labelled l JOIN model USING (file_name) WHERE split = 'train' AND status = 'ok' GROUP BY file_name
)
SELECT file_name, 'linear' AS model, n_train, n_test, intercept, slope, status, mae, rmse, r2, r2_reference,
  train_rmse, train_r2, NULL::DOUBLE AS se_intercept, NULL::DOUBLE AS se_slope
FROM model JOIN counts USING (file_name) LEFT JOIN met USING (file_name) LEFT JOIN train_fit USING (file_name)"""

CURVE_SQL_QUERY_SQL = "WITH " + CLEAN_CTE + r"""
SELECT c.file_name, count(*) AS n_points, min(date) AS first_date, max(date) AS last_date,
  max(retweet) AS last_count, max(t.n) AS n_total
FROM clean c JOIN (SELECT file_name, count(*) AS n FROM clean GROUP BY 1) t USING (file_name)
WHERE date >= 1709251200 AND date < 1710460800 GROUP BY c.file_name"""


def _curve_backtest_sql() -> str:
    from spreadcast.plans.model_sql import poisson_rounds

    linear_part = CURVE_LINEAR_BACKTEST_SQL.split("SELECT file_name, 'linear' AS model")[0]
    return linear_part + """,
ptrain AS (SELECT file_name, elapsed::DOUBLE AS x, retweet AS y FROM labelled WHERE split = 'train'),""" + \
        poisson_rounds("ptrain", "file_name") + """,
pmodel AS (
  SELECT f.file_name, coalesce(p.status, 'too_few_rows') AS status, p.intercept, p.slope
  FROM files f LEFT JOIN poisson_fit p USING (file_name)
),
praw AS (
  SELECT l.file_name, l.retweet AS y, exp(m.intercept + m.slope * l.elapsed) AS p
  FROM labelled l JOIN pmodel m USING (file_name) WHERE l.split = 'test' AND m.slope IS NOT NULL
),
pmet AS (
  SELECT file_name,
    CASE WHEN bool_and(isfinite(p)) THEN avg(abs(y - p)) END AS mae,
    CASE WHEN bool_and(isfinite(p)) THEN sqrt(avg((y - p) * (y - p))) END AS rmse,
    CASE WHEN bool_and(isfinite(p)) AND var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
    CASE WHEN bool_and(isfinite(p)) AND var_pop(p) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(p) END AS r2_reference
  FROM praw GROUP BY file_name
),
pse AS (
  SELECT t.file_name, sum(exp(m.intercept + m.slope * t.x)) AS W,
    sum(exp(m.intercept + m.slope * t.x) * t.x) / sum(exp(m.intercept + m.slope * t.x)) AS xw,
    sum(exp(m.intercept + m.slope * t.x) * t.x * t.x) / sum(exp(m.intercept + m.slope * t.x)) AS ex2
  FROM ptrain t JOIN pmodel m USING (file_name) WHERE m.status = 'ok' GROUP BY t.file_name
)
SELECT file_name, 'linear' AS model, n_train, n_test, intercept, slope, status, mae, rmse, r2, r2_reference,
  train_rmse, train_r2, NULL::DOUBLE AS se_intercept, NULL::DOUBLE AS se_slope
FROM model JOIN counts USING (file_name) LEFT JOIN met USING (file_name) LEFT JOIN train_fit USING (file_name)
UNION ALL
SELECT file_name, 'poisson', n_train, n_test,
  CASE WHEN status IN ('ok', 'not_converged') THEN intercept END,
  CASE WHEN status IN ('ok', 'not_converged') THEN slope END, status,
  CASE WHEN n_test > 0 THEN mae END, CASE WHEN n_test > 0 THEN rmse END, CASE WHEN n_test > 0 THEN r2 END,
  CASE WHEN n_test > 0 THEN r2_reference END, NULL, NULL,
  sqrt((1 + xw * xw / (ex2 - xw * xw + 0.3)) / W), sqrt(1 / (W * (ex2 - xw * xw + 0.3)))
FROM pmodel JOIN counts USING (file_name) LEFT JOIN pmet USING (file_name) LEFT JOIN pse USING (file_name)"""


CURVE_HOLDOUT_BACKTEST_SQL = _curve_backtest_sql()


POINT_TERMS_SQL = """
WITH p AS (SELECT file_name, retweet, date::DOUBLE AS x, "like"::DOUBLE AS y, comments::DOUBLE AS z FROM curve_points)
SELECT 'date,like,comments' AS features, file_name, retweet, [x, x*x, y, x*y, y*y, z, x*z, y*z, z*z] AS terms
FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
UNION ALL
SELECT 'like,comments', file_name, retweet, [y, y*y, y*y*y, z, y*z, y*y*z, z*z, y*z*z, z*z*z]
FROM p WHERE y IS NOT NULL AND z IS NOT NULL"""
