"""Reference SQL (DuckDB dialect) for the final results of the stream jobs."""

from spreadcast.plans.search_sql import PAGE_MATCHES_SQL, POLL_MATCHES_SQL, POLLER_CAPTURE_RECORDS_SQL
from spreadcast.plans.status_sql import EVENTS_CTE

POLL_INGEST_STREAM_SQL = POLL_MATCHES_SQL
PAGE_BACKFILL_SQL = PAGE_MATCHES_SQL
POLLER_CAPTURE_APPEND_SQL = POLLER_CAPTURE_RECORDS_SQL

STREAM_DROP_SEEN_SQL = "SELECT id, min(fetched_at) AS first_fetched_at FROM statuses WHERE id IS NOT NULL GROUP BY id"

STREAM_RUNNING_TOTALS_SQL = "WITH " + EVENTS_CTE + """
SELECT cascade_id, count(*) AS n, max(event_id) AS max_id, max(fetched_at) AS last_fetched_at
FROM events GROUP BY cascade_id"""

STREAM_HOURLY_GROWTH_SQL = "WITH " + EVENTS_CTE + """,
h AS (SELECT cascade_id, date_trunc('hour', ts) AS window_start, count(*) AS n FROM events GROUP BY 1, 2)
SELECT cascade_id, window_start, n,
  sum(n) OVER (PARTITION BY cascade_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_n
FROM h"""

EVENTS_UPSERT_SQL = "WITH " + EVENTS_CTE + """,
fetches AS (
  SELECT id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at FROM parsed
  WHERE id IS NOT NULL AND text IS NOT NULL AND ts IS NOT NULL AND parent_id IS NOT NULL GROUP BY id
)
SELECT cascade_id, event_id, user_id, ts, seconds, first_fetched_at, last_fetched_at
FROM events JOIN fetches ON event_id = id"""

# Valid statuses posted more than a day before the latest of those fetched earlier.
STREAM_LATE_REJECTS_SQL = "WITH " + EVENTS_CTE + """,
first_copies AS (
  SELECT id, parent_id, ts, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, created_at, text, parent_id, user_id) AS rn
    FROM parsed WHERE id IS NOT NULL AND text IS NOT NULL AND ts IS NOT NULL
  ) WHERE rn = 1
),
met AS (
  SELECT *, max(ts) OVER (ORDER BY fetched_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    - INTERVAL 1 DAY AS watermark
  FROM first_copies
)
SELECT id, parent_id, ts, fetched_at, watermark FROM met WHERE ts < watermark"""
