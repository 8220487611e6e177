"""Reference SQL (DuckDB dialect) for searches, summaries, capture logs and date lists."""

from spreadcast.plans.status_sql import CURVE_CTE, EVENTS_CTE

_NORM = "trim(regexp_replace(lower({0}), '\\s+', ' ', 'g'))"
NT = _NORM.format("s.text")
NP = _NORM.format("q.phrase")

PHRASE_MATCHES_SQL = f"""
SELECT search_id, id, parent_id,
  coalesce(parent_id = post_id, false) OR id = post_id AS is_member
FROM (
  SELECT q.search_id, q.post_id, s.id, s.parent_id,
    row_number() OVER (PARTITION BY q.search_id, s.id ORDER BY s.fetched_at, s.parent_id) AS rn
  FROM statuses s JOIN searches q ON contains({NT}, {NP}) AND length({NP}) > 0
  WHERE s.id IS NOT NULL AND s.text IS NOT NULL
) WHERE rn = 1"""

STATUSES_AFTER_CURSOR_SQL = """
SELECT DISTINCT q.search_id, s.id FROM statuses s JOIN searches q ON s.parent_id = q.post_id
WHERE q.mode = 'poll' AND s.id IS NOT NULL AND (q.since_id IS NULL OR s.id > q.since_id)"""

STATUSES_UP_TO_BOUND_SQL = """
SELECT DISTINCT q.search_id, s.id FROM statuses s JOIN searches q ON s.parent_id = q.post_id
WHERE q.mode = 'page' AND s.id IS NOT NULL AND (q.max_id IS NULL OR q.max_id = 0 OR s.id <= q.max_id)"""


def matches_cte(mode: str) -> str:
    """Valid statuses a search of ``mode`` accepts, one row per (search_id, id)."""
    bound = ("(q.since_id IS NULL OR s.id > q.since_id)" if mode == "poll"
             else "(q.max_id IS NULL OR q.max_id = 0 OR s.id <= q.max_id)")
    return EVENTS_CTE + f""",
m AS (
  SELECT q.search_id, q.post_id, s.id, s.ts, s.fetched_at,
    row_number() OVER (PARTITION BY q.search_id, s.id
                       ORDER BY s.fetched_at, s.created_at, s.text, s.parent_id, s.user_id) AS rn,
    min(s.fetched_at) OVER (PARTITION BY q.search_id, s.id) AS first_fetched_at
  FROM parsed s JOIN searches q ON contains({NT}, {NP}) AND length({NP}) > 0
  WHERE q.mode = '{mode}' AND s.id IS NOT NULL AND s.text IS NOT NULL AND s.ts IS NOT NULL AND {bound}
),
matches AS (
  SELECT search_id, post_id, id, ts, floor(epoch(ts))::BIGINT AS seconds, first_fetched_at FROM m WHERE rn = 1
)"""


POLL_MATCHES_SQL = "WITH " + matches_cte("poll") + "\nSELECT * FROM matches"
PAGE_MATCHES_SQL = "WITH " + matches_cte("page") + "\nSELECT * FROM matches"

RUNNING_CURSOR_SQL = "WITH " + matches_cte("poll") + """
SELECT m.search_id, m.id,
  greatest(coalesce(q.since_id, 0),
           max(m.id) OVER (PARTITION BY m.search_id ORDER BY m.first_fetched_at, m.id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cursor
FROM matches m JOIN searches q USING (search_id)"""

SEARCH_HIGH_WATER_MARKS_SQL = "WITH " + matches_cte("poll") + """
SELECT q.search_id, count(m.id) AS n_matches,
  greatest(coalesce(q.since_id, 0), coalesce(max(m.id), coalesce(q.since_id, 0))) AS next_since_id
FROM searches q LEFT JOIN matches m USING (search_id)
WHERE q.mode = 'poll' GROUP BY q.search_id, q.since_id"""

POLLER_CAPTURE_RECORDS_SQL = "WITH " + matches_cte("poll") + """
SELECT search_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS date, seconds, id,
  row_number() OVER (PARTITION BY search_id ORDER BY first_fetched_at, id) AS count
FROM matches"""

SEARCH_YIELD_SQL = "WITH pm AS (" + PHRASE_MATCHES_SQL + """),
rl AS (SELECT parent_id AS post_id, count(*) AS n FROM statuses
       WHERE text IS NULL AND message IS NOT NULL AND code = 88 AND parent_id IS NOT NULL GROUP BY 1),
agg AS (SELECT search_id, count(*) AS n_matches, count(*) FILTER (WHERE is_member) AS n_members,
          min(id) AS first_id, max(id) AS last_id FROM pm GROUP BY 1)
SELECT q.search_id, coalesce(n_matches, 0) AS n_matches, coalesce(n_members, 0) AS n_members,
  first_id, last_id, coalesce(rl.n, 0) AS n_rate_limited
FROM searches q LEFT JOIN agg USING (search_id) LEFT JOIN rl USING (post_id)"""

CASCADE_SUMMARY_SQL = "WITH " + CURVE_CTE + """,
pt AS (SELECT post_id AS cascade_id, min(floor(epoch(
         CASE WHEN regexp_matches(lower(created_at), '^(mon|tue|wed|thu|fri|sat|sun) ')
              THEN timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) END))::BIGINT) AS ps
       FROM posts GROUP BY 1),
half AS (SELECT cascade_id, elapsed AS half_elapsed FROM curve WHERE cum_count + 1 = ceil(n_events / 2.0))
SELECT e.cascade_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts,
  max(seconds) - min(seconds) AS span_seconds, max(half_elapsed) AS half_elapsed,
  min(seconds) - max(ps) AS first_delay_seconds
FROM events e JOIN half USING (cascade_id) LEFT JOIN pt USING (cascade_id)
GROUP BY e.cascade_id"""

TOP_CASCADES_SQL = "WITH " + EVENTS_CTE + """,
sizes AS (SELECT cascade_id, count(*) AS n_events FROM events GROUP BY 1),
top AS (SELECT * FROM sizes ORDER BY n_events DESC, cascade_id LIMIT 10)
SELECT row_number() OVER (ORDER BY n_events DESC, cascade_id) AS rank, cascade_id, n_events,
  (SELECT min(author_id) FROM posts WHERE post_id = cascade_id) AS author_id
FROM top"""

GROWTH_CHECKPOINTS_SQL = "WITH " + CURVE_CTE + """
SELECT cascade_id, count(*) FILTER (WHERE elapsed <= 3600) AS n_1h, count(*) FILTER (WHERE elapsed <= 21600) AS n_6h,
  count(*) FILTER (WHERE elapsed <= 86400) AS n_24h, count(*) AS n_total,
  (count(*) FILTER (WHERE elapsed <= 86400)) / count(*) AS share_24h
FROM curve GROUP BY cascade_id"""

ARRIVAL_COUNTER_SQL = "WITH " + EVENTS_CTE + """
SELECT cascade_id, event_id, row_number() OVER (PARTITION BY cascade_id ORDER BY fetched_at, event_id) AS arrival_n
FROM events"""

LATEST_RESHARES_REPORT_SQL = "WITH " + CURVE_CTE + """
SELECT cascade_id AS post_id, event_id AS id, strftime(to_timestamp(seconds) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date,
  (cum_count + 1)::BIGINT AS n
FROM curve WHERE cum_count + 1 > n_events - 100 AND cascade_id IN (SELECT post_id FROM posts)"""

_REC = r"""'^\{\s*"date"\s*:\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*,\s*"seconds"\s*:\s*(-?\d+)\s*,\s*"id"\s*:\s*(\d+)\s*(?:,\s*count\s+(\d+)\s*)?\}$'"""

CAPTURE_PARSED_CTE = f"""
lines AS (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM capture_lines),
parsed AS (
  SELECT log_file, line_no, line,
    CASE WHEN regexp_matches(t, {_REC}) THEN try_strptime(regexp_extract(t, {_REC}, 1), '%Y-%m-%d %H:%M:%S') END AS ts,
    TRY_CAST(CASE WHEN regexp_matches(t, {_REC}) THEN regexp_extract(t, {_REC}, 2) END AS BIGINT) AS seconds,
    TRY_CAST(CASE WHEN regexp_matches(t, {_REC}) THEN regexp_extract(t, {_REC}, 3) END AS BIGINT) AS id,
    CASE WHEN regexp_matches(t, {_REC}) THEN regexp_extract(t, {_REC}, 4) END AS ct,
    regexp_matches(t, {_REC}) AS shape
  FROM lines WHERE length(t) > 0
),
checked AS (
  SELECT *, TRY_CAST(nullif(ct, '') AS BIGINT) AS count,
    coalesce(shape AND ts IS NOT NULL AND seconds IS NOT NULL AND id IS NOT NULL
             AND (ct = '' OR TRY_CAST(ct AS BIGINT) IS NOT NULL), false) AS ok
  FROM parsed
),
records AS (
  SELECT log_file, line_no, ts, seconds, id, count, seconds - floor(epoch(ts))::BIGINT AS skew_seconds
  FROM checked WHERE ok
)"""

CAPTURE_LOG_RECOVERY_SQL = "WITH " + CAPTURE_PARSED_CTE + "\nSELECT * FROM records"

CAPTURE_CLOCK_SKEW_SQL = "WITH " + CAPTURE_PARSED_CTE + """,
sk AS (SELECT log_file, skew_seconds AS skew, count(*) AS c FROM records GROUP BY 1, 2),
pf AS (SELECT log_file, list_sort(list(skew)) AS skews, arg_max(skew, c * 1e12 - skew) AS host_offset FROM sk GROUP BY 1),
cnt AS (SELECT log_file, count(*) FILTER (WHERE ok) AS n_records, count(*) FILTER (WHERE NOT ok) AS n_rejects
        FROM checked GROUP BY 1)
SELECT log_file, count(*) AS n_lines, coalesce(max(n_records), 0) AS n_records, coalesce(max(n_rejects), 0) AS n_rejects,
  coalesce(max(skews), []::BIGINT[]) AS skews, max(host_offset) AS host_offset
FROM capture_lines LEFT JOIN cnt USING (log_file) LEFT JOIN pf USING (log_file) GROUP BY log_file"""

CAPTURE_LOG_CURVES_SQL = "WITH " + CAPTURE_PARSED_CTE + """,
c AS (SELECT TRY_CAST(regexp_extract(log_file, '^(?:poll|page)-([0-9]+)-', 1) AS BIGINT) AS cascade_id, * FROM records),
ids AS (SELECT cascade_id, id, arg_min(ts, (log_file, line_no)) AS ts FROM c WHERE cascade_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT cascade_id, id, floor(epoch(ts))::BIGINT AS seconds FROM ids)
SELECT cascade_id, id, seconds, seconds - min(seconds) OVER (PARTITION BY cascade_id) AS elapsed,
  (row_number() OVER (PARTITION BY cascade_id ORDER BY seconds, id) - 1)::DOUBLE AS cum_count
FROM s"""

DATE_SERIES_PLOT_SQL = r"""
WITH p AS (
  SELECT series_file, line_no, regexp_replace(created_at, '^\s+|\s+$', '', 'g') AS c FROM date_series
),
t AS (
  SELECT series_file, line_no,
    CASE WHEN regexp_matches(lower(c), '^(mon|tue|wed|thu|fri|sat|sun) ')
         THEN timezone('UTC', try_strptime(c, '%a %b %d %H:%M:%S %z %Y')) END AS ts
  FROM p
)
SELECT series_file, line_no, ts, floor(epoch(ts)) / 86400.0 + 719163 AS day_number,
  row_number() OVER (PARTITION BY series_file ORDER BY ts, line_no DESC) AS n
FROM t WHERE ts IS NOT NULL"""


SEARCH_OVERLAP_SQL = "WITH matches AS (" + PHRASE_MATCHES_SQL + """)
SELECT id, list_sort(list(DISTINCT search_id)) AS search_ids, count(DISTINCT search_id) AS n_searches,
  count(DISTINCT post_id) AS n_posts
FROM matches JOIN searches USING (search_id) GROUP BY id HAVING count(DISTINCT search_id) > 1"""

TRENDING_POSTS_SQL = "WITH " + EVENTS_CTE + """,
hours AS (SELECT DISTINCT seconds // 3600 AS h FROM events),
grown AS (
  SELECT h, cascade_id, count(*) FILTER (seconds >= (h - 23) * 3600) AS n_24h,
    count(*) FILTER (seconds < (h - 23) * 3600) AS n_before
  FROM hours JOIN events ON seconds >= (h - 47) * 3600 AND seconds < (h + 1) * 3600 GROUP BY h, cascade_id
)
SELECT to_timestamp(h * 3600)::TIMESTAMP AS hour_start,
  row_number() OVER (PARTITION BY h ORDER BY n_24h DESC, cascade_id) AS rank, cascade_id, n_24h, n_before
FROM grown WHERE n_24h > 0 QUALIFY rank <= 10"""
