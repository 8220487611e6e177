"""Reference SQL (DuckDB dialect) for the jobs that forecast how far a post will spread."""

from spreadcast.plans.model_sql import poisson_rounds
from spreadcast.plans.status_sql import CURVE_CTE


def both_fits(source: str, key: str) -> str:
    """CTEs that end with ``fits``: the line and the Poisson model of each ``key`` of ``source`` (columns key, x, y)."""
    return f"""
moments AS (
  SELECT {key}, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS c
  FROM {source} GROUP BY {key}
),
slopes AS (
  SELECT *, CASE WHEN n < 2 THEN 'too_few_rows' WHEN vx = 0 THEN 'constant_time' ELSE 'ok' END AS status,
    CASE WHEN vy = 0 THEN 0.0 WHEN vx > 0
      THEN sign(c) * greatest(abs(c) / sqrt(vx) - 0.24, 0) / (sqrt(vx) * (1 + 0.06 / sqrt(vy))) END AS slope
  FROM moments
),""" + poisson_rounds(source, key) + f""",
fits AS (
  SELECT {key}, 'linear' AS model, n, status, my - slope * mx AS intercept, slope FROM slopes
  UNION ALL SELECT {key}, 'poisson', n, status, intercept, slope FROM poisson_fit
)"""


def _forecast(x: str) -> str:
    value = f"CASE WHEN model = 'linear' THEN intercept + slope * {x} WHEN intercept + slope * {x} < 709.78 THEN exp(intercept + slope * {x}) END"
    return f"CASE WHEN status = 'ok' THEN {value} END"


# Counts after six hours and three days of cascades whose outcome is known, older ones for training.
OUTCOMES_CTE = CURVE_CTE + """,
sizes AS (
  SELECT cascade_id, min(seconds) AS first, count(*) FILTER (WHERE elapsed <= 21600) AS n_early,
    count(*) FILTER (WHERE elapsed <= 259200) AS n_final
  FROM curve GROUP BY cascade_id HAVING min(seconds) + 259200 <= (SELECT max(seconds) FROM curve)
),
ages AS (SELECT *, first - min(first) OVER () AS d, max(first) OVER () - min(first) OVER () AS span FROM sizes)"""

SIZE_FROM_EARLY_COUNT_SQL = "WITH " + OUTCOMES_CTE + """,
line AS (
  SELECT CASE WHEN min(n_early) = max(n_early) THEN 0 ELSE regr_slope(ln(n_final), ln(n_early)) END AS b,
    avg(ln(n_final)) AS my, avg(ln(n_early)) AS mx
  FROM ages WHERE 5 * d < 4 * span
)
SELECT cascade_id, n_early, n_final, exp(my + b * (ln(n_early) - mx)) AS forecast FROM ages, line WHERE 5 * d > 4 * span"""

EARLY_FORECAST_BACKTEST_SQL = "WITH " + OUTCOMES_CTE + """,
seen AS (
  SELECT cascade_id || '/' || w AS part, elapsed::DOUBLE AS x, cum_count AS y
  FROM curve JOIN sizes USING (cascade_id), (VALUES (3600), (21600), (86400)) windows(w) WHERE elapsed < w
),""" + both_fits("seen", "part") + f"""
SELECT cascade_id, split_part(part, '/', 2)::BIGINT AS window_seconds, model, n AS n_seen, status,
  {_forecast('259200')} AS forecast, (n_final - 1)::DOUBLE AS actual
FROM fits JOIN sizes ON split_part(part, '/', 1)::BIGINT = cascade_id"""

LIVE_FORECASTS_SQL = "WITH " + CURVE_CTE + """,
points AS (SELECT cascade_id, elapsed::DOUBLE AS x, cum_count AS y FROM curve),""" + both_fits("points", "cascade_id") + f""",
times AS (SELECT cascade_id, max(elapsed) + 86400 AS ahead, max(seconds) + 86400 AS until_seconds FROM curve GROUP BY cascade_id)
SELECT cascade_id, model, n, status, CASE WHEN status = 'ok' THEN intercept END AS intercept,
  CASE WHEN status = 'ok' THEN slope END AS slope, to_timestamp(until_seconds) AS forecast_at, {_forecast('ahead')} AS forecast
FROM fits JOIN times USING (cascade_id)"""
