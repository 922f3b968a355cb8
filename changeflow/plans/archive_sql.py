"""Reference SQL (DuckDB dialect) for the jobs in ``archive``."""

from changeflow.plans.events_sql import DECODED_EVENTS_SQL, NORMALIZED_EVENTS_SQL, WIKI_COUNTS_SQL

SITE_SESSIONS_SQL = f"""
WITH ev AS ({NORMALIZED_EVENTS_SQL}), marked AS (
  SELECT site, event_time, coalesce(event_time - lag(event_time) OVER w >= INTERVAL 5 minute, true) AS fresh
  FROM ev WINDOW w AS (PARTITION BY site ORDER BY event_time)
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY site ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM marked
), minutes AS (
  SELECT site, session, min(event_time) AS a, max(event_time) AS b, count(*) AS n
  FROM numbered GROUP BY site, session, epoch_us(event_time) // 60000000
)
SELECT site, min(a) AS session_start, max(b) AS session_end, CAST(sum(n) AS BIGINT) AS events,
       (epoch_us(max(b)) - epoch_us(min(a))) / 1e6 AS length_seconds, max(n) AS peak_per_minute
FROM minutes GROUP BY site, session
"""

TRENDING_PAGES_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL}), pages AS (
  SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour, coalesce(server_name, 'unknown') AS site,
         title, count(DISTINCT "user") AS editors, count(*) AS edits
  FROM dec WHERE type IN ('edit', 'new') AND NOT bot AND title IS NOT NULL AND "user" IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(DISTINCT "user") >= 2
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY editors DESC, edits DESC, site, title) AS INTEGER) AS rank,
       site, title, editors, edits
FROM pages QUALIFY rank <= 10
"""

EDITOR_RETENTION_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL}), active AS (
  SELECT DISTINCT "user", epoch_us(event_time) // 86400000000 AS d
  FROM (SELECT "user", event_time, bot FROM dec UNION ALL SELECT "user", event_time, bot FROM change_archive)
  WHERE NOT bot AND "user" IS NOT NULL
), cohorts AS (SELECT "user", min(d) AS c FROM active GROUP BY 1
), sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY 1
), back AS (SELECT c, d, count(*) AS n FROM active JOIN cohorts USING ("user") GROUP BY 1, 2)
SELECT DATE '1970-01-01' + CAST(s.c AS INTEGER) AS cohort_day, DATE '1970-01-01' + CAST(days.d AS INTEGER) AS day,
       s.n AS cohort_size, coalesce(back.n, 0) AS active_users, coalesce(back.n, 0) / s.n AS retention
FROM sizes s JOIN (SELECT DISTINCT d FROM active) days ON days.d >= s.c LEFT JOIN back ON back.c = s.c AND back.d = days.d
"""

# The alert's id and text are left to the spike tests; this states which rows alert, and against what.
FORECAST_ALERTS_SQL = f"""
WITH counts AS ({WIKI_COUNTS_SQL}), old AS (
  SELECT DISTINCT event_id, coalesce(server_name, 'unknown') AS site, epoch_us(event_time) // 86400000000 AS d,
         epoch_us(event_time) // 3600000000 % 24 AS h
  FROM change_archive
), asked AS (
  SELECT *, epoch_us(window_start) // 86400000000 AS d, epoch_us(window_start) // 3600000000 % 24 AS h FROM counts
), usual AS (
  SELECT DISTINCT a.site, a.d, a.h,
         (SELECT count(*) FROM old o WHERE o.site = a.site AND o.d < a.d AND o.h = a.h) AS n,
         (SELECT count(DISTINCT o.d) FROM old o WHERE o.d < a.d AND o.h = a.h) AS c
  FROM asked a WHERE EXISTS (SELECT 1 FROM old o WHERE o.site = a.site AND o.d < a.d)
), based AS (
  SELECT asked.*, greatest(CASE WHEN c = 0 THEN 0.0 ELSE n / (60 * c) END, 1.0) AS baseline FROM asked JOIN usual USING (site, d, h)
)
SELECT site, window_start, CASE WHEN edits > 4.0 * baseline THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
       edits AS edit_count, baseline
FROM based WHERE edits > 2.5 * baseline
"""

ARCHIVE_CHANGES_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL}), new AS (
  SELECT DISTINCT ON (event_id) TRY_CAST(id AS BIGINT) AS event_id, date_trunc('second', event_time) AS event_time,
         server_name, type, "user", bot
  FROM dec WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
  ORDER BY event_id, dec.event_time, "partition", "offset"
)
SELECT DISTINCT * FROM change_archive
UNION ALL SELECT * FROM new WHERE event_id NOT IN (SELECT event_id FROM change_archive)
"""

ACTIVE_EDITORS_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL}), every AS (
  SELECT event_time, server_name, "user", bot FROM change_archive UNION ALL SELECT event_time, server_name, "user", bot FROM dec
), human AS (
  SELECT DISTINCT epoch_us(event_time) // 86400000000 AS d, coalesce(server_name, 'unknown') AS site, "user" FROM every WHERE NOT bot AND "user" IS NOT NULL
), keyed AS (SELECT * FROM human UNION SELECT d, NULL, "user" FROM human
), days AS (SELECT unnest(range(min(d), max(d) + 1)) AS d FROM human)
SELECT k.site, DATE '1970-01-01' + CAST(days.d AS INTEGER) AS day, count(DISTINCT CASE WHEN k.d = days.d THEN "user" END) AS editors_day,
       count(DISTINCT "user") AS editors_week
FROM days JOIN keyed k ON k.d BETWEEN days.d - 6 AND days.d GROUP BY k.site, days.d
"""

SHARED_EDITORS_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL}), people AS (
  SELECT DISTINCT coalesce(server_name, 'unknown') AS site, "user"
  FROM (SELECT server_name, "user", bot FROM change_archive UNION ALL SELECT server_name, "user", bot FROM dec)
  WHERE NOT bot AND "user" IS NOT NULL
), sizes AS (SELECT site, count(*) AS n FROM people GROUP BY site
), pairs AS (
  SELECT a.site AS site_a, b.site AS site_b, count(*) AS shared FROM people a JOIN people b ON a."user" = b."user" AND a.site < b.site GROUP BY 1, 2
)
SELECT site_a, site_b, x.n AS editors_a, y.n AS editors_b, shared, shared / (x.n + y.n - shared) AS overlap
FROM pairs JOIN sizes x ON x.site = site_a JOIN sizes y ON y.site = site_b
"""
