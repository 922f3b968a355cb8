"""Reference SQL (DuckDB dialect) for the snapshot-table jobs in ``serving``.

Each constant states what one job returns over the stored snapshot tables,
registered as views under their own names.
"""

STATS_HISTORY_SQL = """
WITH newest AS (
  SELECT * FROM edit_stats_snapshot ORDER BY recorded_at DESC, id DESC LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY recorded_at, id) AS INTEGER) AS position, id,
       coalesce(window_start, recorded_at) AS window_start, coalesce(window_end, recorded_at) AS window_end,
       total_edits, unique_users, avg_edit_size, edits_per_minute, recorded_at
FROM newest
"""

BOT_RATIO_HISTORY_SQL = """
WITH newest AS (
  SELECT * FROM bot_ratio_snapshot ORDER BY recorded_at DESC, id DESC LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY recorded_at, id) AS INTEGER) AS position, id,
       bot_edits, human_edits, bot_percentage, recorded_at AS window_start
FROM newest
"""

SNAPSHOT_RANGE_SQL = """
SELECT * FROM edit_stats_snapshot
WHERE recorded_at BETWEEN TIMESTAMPTZ '2026-03-02 06:00:00+00' AND TIMESTAMPTZ '2026-03-02 12:00:00+00'
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM edit_stats_snapshot ORDER BY recorded_at DESC, id DESC LIMIT 1
"""

SNAPSHOT_RETENTION_SQL = """
SELECT 'edit_stats_snapshot' AS source_table, id, recorded_at FROM edit_stats_snapshot
WHERE recorded_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
UNION ALL
SELECT 'bot_ratio_snapshot' AS source_table, id, recorded_at FROM bot_ratio_snapshot
WHERE recorded_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

STALE_SNAPSHOTS_SQL = """
WITH w AS (
  SELECT *, lag(window_start) OVER (ORDER BY recorded_at, id) AS prev
  FROM edit_stats_snapshot WHERE window_start IS NOT NULL
)
SELECT id, recorded_at, window_start, (epoch_us(recorded_at) - epoch_us(window_end)) / 1e6 AS age_seconds
FROM w WHERE prev = window_start
"""

SNAPSHOT_GAPS_SQL = """
WITH s AS (
  SELECT 'edit_stats_snapshot' AS source_table, 60 AS period, recorded_at,
         lag(recorded_at) OVER (ORDER BY recorded_at, id) AS prev FROM edit_stats_snapshot
  UNION ALL
  SELECT 'bot_ratio_snapshot', 300, recorded_at,
         lag(recorded_at) OVER (ORDER BY recorded_at, id) FROM bot_ratio_snapshot
)
SELECT source_table, prev AS gap_start, recorded_at AS gap_end,
       (epoch_us(recorded_at) - epoch_us(prev)) / 1e6 AS seconds
FROM s WHERE prev IS NOT NULL AND (epoch_us(recorded_at) - epoch_us(prev)) > period * 1.5e6
"""

GATEWAY_RESTART_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS record_time
  FROM (SELECT topic, "partition", "offset", "timestamp" FROM change_records UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM result_records)
), positions AS (
  SELECT topic, "partition", coalesce(min("offset") FILTER (WHERE epoch_us(record_time) >= 1772452800000000), max("offset") + 1) AS joined,
         coalesce(min("offset") FILTER (WHERE epoch_us(record_time) >= 1772474400000000), max("offset") + 1) AS stopped
  FROM rec GROUP BY 1, 2
)
SELECT topic, "partition", "offset", record_time, CASE WHEN "offset" < stopped THEN 1 ELSE 2 END AS session
FROM rec JOIN positions USING (topic, "partition") WHERE "offset" >= joined
"""
