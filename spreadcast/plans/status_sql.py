"""Reference SQL (DuckDB dialect) stating what the status jobs return.

Each constant is a complete query over views named like the raw tables
(``statuses``, ``posts``, ``searches``).  The test suite runs them in DuckDB
and compares with the Spark jobs; they are specifications, not the
implementation.
"""

# Valid reshares, one per id from its earliest-fetched copy.
EVENTS_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(lower(created_at), '^(mon|tue|wed|thu|fri|sat|sun) ')
         THEN timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) END AS ts
  FROM statuses
),
events AS (
  SELECT parent_id AS cascade_id, id AS event_id, user_id, ts,
         floor(epoch(ts))::BIGINT AS seconds, fetched_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, created_at, text, parent_id, user_id) AS rn
    FROM parsed
    WHERE id IS NOT NULL AND text IS NOT NULL AND ts IS NOT NULL AND parent_id IS NOT NULL
  ) WHERE rn = 1
)"""

# Labelled growth curve of every cascade.
CURVE_CTE = EVENTS_CTE + r""",
curve AS (
  SELECT cascade_id, event_id, seconds, user_id,
    seconds - min(seconds) OVER (PARTITION BY cascade_id) AS elapsed,
    (row_number() OVER (PARTITION BY cascade_id ORDER BY seconds, event_id) - 1)::DOUBLE AS cum_count,
    max(seconds) OVER (PARTITION BY cascade_id) - min(seconds) OVER (PARTITION BY cascade_id) AS span,
    count(*) OVER (PARTITION BY cascade_id) AS n_events
  FROM events
),
labelled AS (
  SELECT *, CASE WHEN 5 * elapsed < 4 * span THEN 'train'
                 WHEN 5 * elapsed > 4 * span THEN 'test' ELSE 'boundary' END AS split
  FROM curve
)"""

NORMALIZE_STATUSES_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM events"

REJECTED_STATUSES_SQL = "WITH " + EVENTS_CTE + r"""
SELECT id, created_at, fetched_at, reason FROM (
  SELECT *, CASE
    WHEN id IS NULL AND (message IS NOT NULL OR code IS NOT NULL) THEN 'error_record'
    WHEN id IS NULL THEN 'no_id'
    WHEN text IS NULL THEN 'no_text'
    WHEN ts IS NULL THEN 'bad_created_at' END AS reason
  FROM parsed
) WHERE reason IS NOT NULL"""

STATUS_ARCHIVE_SCAN_SQL = r"""
SELECT *, CASE
  WHEN id IS NULL AND (message IS NOT NULL OR code IS NOT NULL) THEN 'error'
  WHEN id IS NOT NULL AND text IS NOT NULL THEN 'status'
  WHEN id IS NOT NULL AND text IS NULL THEN 'withheld'
  ELSE 'other' END AS kind
FROM statuses"""

PARSE_CREATED_AT_SQL = r"""
SELECT created_at,
  CASE WHEN regexp_matches(lower(created_at), '^(mon|tue|wed|thu|fri|sat|sun) ')
       THEN timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) END AS ts
FROM (SELECT DISTINCT created_at FROM statuses WHERE created_at IS NOT NULL)"""

DISTINCT_STATUSES_SQL = r"""
SELECT id, created_at, text, parent_id, user_id, first_fetched_at, last_fetched_at, copies FROM (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY fetched_at, created_at, text, parent_id, user_id) AS rn,
    min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at,
    max(fetched_at) OVER (PARTITION BY id) AS last_fetched_at,
    count(*) OVER (PARTITION BY id) AS copies
  FROM statuses WHERE id IS NOT NULL
) WHERE rn = 1"""

VALID_STATUSES_SQL = "SELECT id, text, fetched_at FROM statuses WHERE text IS NOT NULL"

RATE_LIMIT_ERRORS_SQL = r"""
SELECT message, code, parent_id, fetched_at FROM statuses
WHERE text IS NULL AND message IS NOT NULL AND code = 88"""

ERROR_CODE_SUMMARY_SQL = r"""
SELECT CAST(fetched_at AS DATE) AS day, code, count(*) AS n, count(DISTINCT parent_id) AS n_posts
FROM statuses WHERE id IS NULL AND (message IS NOT NULL OR code IS NOT NULL)
GROUP BY ALL"""

STATUS_PROJECTION_SQL = "SELECT id, created_at, search_metadata FROM statuses WHERE id IS NOT NULL"

RESHARES_OF_POSTS_SQL = r"""
SELECT id, parent_id, fetched_at FROM statuses
WHERE id IS NOT NULL AND parent_id IN (SELECT post_id FROM posts)"""

LATE_ARRIVALS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT cascade_id, event_id, ts, fetched_at,
  floor((epoch_us(fetched_at) - epoch_us(ts)) / 1000000)::BIGINT AS lag_seconds
FROM events WHERE epoch_us(fetched_at) - epoch_us(ts) > 86400000000::BIGINT"""

FORMAT_CAPTURE_DATES_SQL = "WITH " + EVENTS_CTE + r"""
SELECT event_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS date FROM events"""

EPOCH_SECONDS_SQL = "WITH " + EVENTS_CTE + "\nSELECT event_id, seconds FROM events"

DAY_NUMBERS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT event_id, seconds / 86400.0 + 719163 AS day_number FROM events"""

CAPTURE_RECORDS_JSON_SQL = "WITH " + EVENTS_CTE + r"""
SELECT event_id,
  '{"date":"' || strftime(ts, '%Y-%m-%d %H:%M:%S') || '","seconds":' || seconds::VARCHAR
  || ',"id":' || event_id::VARCHAR || '}' AS record
FROM events"""

BUILD_CURVES_SQL = "WITH " + CURVE_CTE + "\nSELECT cascade_id, event_id, seconds, elapsed, cum_count FROM curve"

CUMULATIVE_COUNTS_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id, event_id, (cum_count + 1)::BIGINT AS n FROM curve"""

REBASED_TIMES_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id, event_id, seconds - elapsed AS origin, elapsed FROM curve"""

CASCADE_TIME_BOUNDS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT cascade_id, min(seconds) AS first_seconds, max(seconds) AS last_seconds,
  max(seconds) - min(seconds) AS span, count(*) AS n
FROM events GROUP BY cascade_id"""

ATTACH_TIME_BOUNDS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT cascade_id, event_id, seconds,
  min(seconds) OVER (PARTITION BY cascade_id) AS first_seconds,
  max(seconds) OVER (PARTITION BY cascade_id) AS last_seconds
FROM events"""

SPLIT_CUTOFFS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT cascade_id, first_seconds, span,
  (5 * first_seconds + 4 * span)::DOUBLE / 5.0 AS cutoff,
  (4 * span)::DOUBLE / 5.0 AS cutoff_elapsed
FROM (SELECT cascade_id, min(seconds) AS first_seconds, max(seconds) - min(seconds) AS span
      FROM events GROUP BY cascade_id)"""

SPLIT_ASSIGNMENT_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id, event_id, elapsed, cum_count, split FROM labelled"""

TRAIN_ROWS_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id, event_id, elapsed, cum_count FROM labelled WHERE split = 'train'"""

HOLDOUT_ROWS_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id, event_id, elapsed, cum_count FROM labelled WHERE split = 'test'"""

SPLIT_COUNTS_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id,
  count(*) FILTER (WHERE split = 'train') AS n_train,
  count(*) FILTER (WHERE split = 'boundary') AS n_boundary,
  count(*) FILTER (WHERE split = 'test') AS n_test
FROM labelled GROUP BY cascade_id"""

SAME_SECOND_RANKS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT cascade_id, event_id, seconds,
  row_number() OVER (PARTITION BY cascade_id, seconds ORDER BY event_id) AS second_rank,
  count(*) OVER (PARTITION BY cascade_id, seconds) AS second_size
FROM events"""

LATEST_RESHARES_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id, event_id, seconds, (cum_count + 1)::BIGINT AS n FROM curve
WHERE cum_count + 1 > n_events - 100"""

LATEST_SPLIT_ROWS_SQL = "WITH " + CURVE_CTE + r"""
SELECT * FROM (
  SELECT cascade_id, split,
    row_number() OVER (PARTITION BY cascade_id, split ORDER BY elapsed DESC, event_id DESC) AS position,
    event_id, elapsed, cum_count
  FROM labelled WHERE split <> 'boundary'
) WHERE position <= 100"""

CURVE_TIME_ORDER_SQL = "WITH " + CURVE_CTE + r"""
SELECT cascade_id, event_id, elapsed, cum_count, split FROM labelled
ORDER BY cascade_id, elapsed DESC, event_id DESC"""

# Elastic-net line (penalty 0.3, mixing 0.8) on each cascade's train rows.
LINEAR_FIT_CTE = CURVE_CTE + r""",
cascades AS (SELECT DISTINCT cascade_id FROM curve),
lin_m AS (
  SELECT cascade_id, count(*) AS n, avg(elapsed) AS mx, avg(cum_count) AS my,
    var_pop(elapsed) AS vx, var_pop(cum_count) AS vy, covar_pop(elapsed, cum_count) AS c
  FROM labelled WHERE split = 'train' GROUP BY cascade_id
),
lin_s AS (
  SELECT c.cascade_id, coalesce(n, 0) AS n, mx, my, vx, vy, cc AS c,
    CASE WHEN coalesce(n, 0) < 2 THEN 'too_few_rows' WHEN vx = 0 THEN 'constant_time' ELSE 'ok' END AS status
  FROM cascades c LEFT JOIN (SELECT cascade_id, n, mx, my, vx, vy, c AS cc FROM lin_m) m USING (cascade_id)
),
linear_fit AS (
  SELECT cascade_id, 'linear' AS model, n, status,
    CASE WHEN status = 'ok' THEN
      CASE WHEN vy = 0 THEN 0.0
           ELSE sign(c) * greatest(abs(c) / sqrt(vx) - 0.24, 0) / (sqrt(vx) * (1 + 0.06 / sqrt(vy))) END
    END AS slope, mx, my
  FROM lin_s
),
linear_model AS (
  SELECT cascade_id, model, n, my - slope * mx AS intercept, slope, status FROM linear_fit
),
lin_scored AS (
  SELECT l.cascade_id, l.event_id, l.cum_count AS y, m.intercept + m.slope * l.elapsed AS p
  FROM labelled l JOIN linear_model m USING (cascade_id)
  WHERE l.split = 'test' AND m.slope IS NOT NULL
),
lin_metrics AS (
  SELECT cascade_id, count(*) AS n_test, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
    CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
    CASE WHEN var_pop(p) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(p) END AS r2_reference
  FROM lin_scored GROUP BY cascade_id
),
counts AS (
  SELECT cascade_id, count(*) FILTER (WHERE split = 'train') AS n_train,
    count(*) FILTER (WHERE split = 'test') AS n_test
  FROM labelled GROUP BY cascade_id
)"""

FIT_LINEAR_SQL = "WITH " + LINEAR_FIT_CTE + "\nSELECT * FROM linear_model"

LINEAR_HOLDOUT_SLICE_SQL = "WITH " + LINEAR_FIT_CTE + r"""
SELECT m.cascade_id, c.n_train, c.n_test, m.intercept, m.slope * 86400 AS slope_per_day, m.status,
  x.mae, x.rmse, x.r2
FROM linear_model m JOIN counts c USING (cascade_id) LEFT JOIN lin_metrics x USING (cascade_id)"""

TRAINING_METRICS_SQL = "WITH " + LINEAR_FIT_CTE + r"""
SELECT cascade_id, count(*) AS n_train,
  sqrt(avg(power(cum_count - (intercept + slope * elapsed), 2))) AS rmse,
  CASE WHEN var_pop(cum_count) > 0
       THEN 1 - avg(power(cum_count - (intercept + slope * elapsed), 2)) / var_pop(cum_count) END AS r2
FROM labelled JOIN linear_model USING (cascade_id)
WHERE split = 'train' AND status = 'ok'
GROUP BY cascade_id"""

LINEAR_RESIDUALS_SQL = "WITH " + LINEAR_FIT_CTE + r"""
SELECT cascade_id, event_id, cum_count - (intercept + slope * elapsed) AS residual
FROM labelled JOIN linear_model USING (cascade_id)
WHERE split = 'train' AND status = 'ok'"""
