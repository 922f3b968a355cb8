"""Reference SQL (DuckDB dialect) for the event-topic jobs in ``events``.

Each constant states what one job returns, over the tables registered as
views under their own names.  Tests run both and compare.  Times are epoch
microsecond arithmetic so that results do not depend on a session time zone.
"""

# Decoded change events: one row per distinct record whose value is valid
# UTF-8 holding one JSON object with well-typed fields.
DECODED_EVENTS_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         "partition", "offset", "timestamp" AS event_time, try(decode(value)) AS txt
  FROM change_records
), js AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM rec
), typed AS (
  SELECT *, json_type(j, ['$.id', '$.type', '$.wiki', '$.title', '$.user', '$.bot', '$.server_name',
                          '$.timestamp', '$.length', '$.length.new', '$.length.old', '$.comment', '$.meta']) AS k
  FROM js WHERE j IS NOT NULL
), vals AS (
  SELECT "partition", "offset", event_time, k,
    CASE WHEN k[1] NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN k[2] NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.type') END AS type,
    CASE WHEN k[3] NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.wiki') END AS wiki,
    CASE WHEN k[4] NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.title') END AS title,
    CASE WHEN k[5] NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.user') END AS "user",
    CASE WHEN k[6] IS NULL OR k[6] = 'NULL' THEN false
         WHEN k[6] = 'BOOLEAN' THEN CAST(json_extract(j, '$.bot') AS BOOLEAN)
         WHEN k[6] = 'VARCHAR' AND json_extract_string(j, '$.bot') IN ('true', 'false')
              THEN json_extract_string(j, '$.bot') = 'true' END AS bot,
    CASE WHEN k[7] NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.server_name') END AS server_name,
    CASE WHEN k[8] IS NULL OR k[8] = 'NULL' THEN 0
         WHEN k[8] IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT)
         WHEN k[8] = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN k[10] IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.length.new') AS INTEGER) END AS length_new,
    CASE WHEN k[11] IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.length.old') AS INTEGER) END AS length_old,
    CASE WHEN k[12] NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.comment') END AS comment
  FROM typed
)
SELECT "partition", "offset", event_time, id, type, wiki, title, "user", bot, server_name, "timestamp",
       length_new, length_old, comment
FROM vals
WHERE coalesce(k[1], '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(k[2], '') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(k[3], '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(k[4], '') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(k[5], '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(k[7], '') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(k[12], '') NOT IN ('OBJECT', 'ARRAY')
  AND bot IS NOT NULL AND "timestamp" IS NOT NULL
  AND coalesce(k[9], 'NULL') IN ('NULL', 'OBJECT')
  AND (k[10] IS NULL OR k[10] = 'NULL' OR length_new IS NOT NULL)
  AND (k[11] IS NULL OR k[11] = 'NULL' OR length_old IS NOT NULL)
  AND coalesce(k[13], 'NULL') IN ('NULL', 'OBJECT')
"""

NORMALIZED_EVENTS_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL})
SELECT "partition", "offset", event_time, coalesce(server_name, 'unknown') AS site,
       coalesce("user", 'anonymous') AS user_key, bot, type,
       abs(CAST(coalesce(length_new, 0) AS BIGINT) - CAST(coalesce(length_old, 0) AS BIGINT)) AS size
FROM dec
"""

_EV = f"WITH ev AS ({NORMALIZED_EVENTS_SQL})"


def _bucket(col: str, micros: int) -> str:
    return f"make_timestamp((epoch_us({col}) // {micros}) * {micros})"


MINUTE = 60_000_000
FIVE_MINUTES = 300_000_000
HOUR = 3_600_000_000

EDIT_STATS_SQL = f"""{_EV}
SELECT {_bucket('event_time', MINUTE)} AS window_start,
       {_bucket('event_time', MINUTE)} + INTERVAL 1 minute AS window_end,
       count(*) AS total_edits, count(DISTINCT user_key) AS unique_users,
       sum(size) / count(*) AS avg_edit_size, count(*) / 1.0 AS edits_per_minute
FROM ev GROUP BY 1, 2
"""

WIKI_COUNTS_SQL = f"""{_EV}
SELECT {_bucket('event_time', MINUTE)} AS window_start,
       {_bucket('event_time', MINUTE)} + INTERVAL 1 minute AS window_end, site, count(*) AS edits
FROM ev GROUP BY 1, 2, 3
"""

TOP_WIKIS_SQL = f"""
WITH counts AS ({WIKI_COUNTS_SQL}), ranked AS (
  SELECT window_start, site, edits,
         row_number() OVER (PARTITION BY window_start ORDER BY edits DESC, site) AS rank,
         sum(edits) OVER (PARTITION BY window_start) AS total
  FROM counts
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, site, edits, edits / total * 100.0 AS percentage
FROM ranked WHERE rank <= 10
"""

WIKI_WINDOW_SUMMARY_SQL = f"""
WITH counts AS ({WIKI_COUNTS_SQL})
SELECT window_start, count(*) AS sites, arg_min(site, (-edits, site)) AS leader, max(edits) AS leader_edits
FROM counts GROUP BY 1
"""

BOT_RATIO_SQL = f"""{_EV}
SELECT {_bucket('event_time', FIVE_MINUTES)} AS window_start,
       {_bucket('event_time', FIVE_MINUTES)} + INTERVAL 5 minute AS window_end,
       count(*) FILTER (WHERE bot) AS bot_edits, count(*) FILTER (WHERE NOT bot) AS human_edits,
       count(*) FILTER (WHERE bot) / count(*) * 100.0 AS bot_percentage
FROM ev GROUP BY 1, 2
"""

SPIKE_BASELINE_SQL = f"""
WITH counts AS ({WIKI_COUNTS_SQL})
SELECT window_start, site, edits,
       coalesce(avg(edits) OVER w, 0.0) AS baseline, CAST(count(edits) OVER w AS INTEGER) AS prior
FROM counts
WINDOW w AS (PARTITION BY site ORDER BY window_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

SITE_MINUTE_ACTIVITY_SQL = f"""{_EV}
SELECT {_bucket('event_time', MINUTE)} AS window_start, site, count(*) AS edits,
       count(*) FILTER (WHERE bot) AS bot_edits, count(*) FILTER (WHERE NOT bot) AS human_edits,
       count(DISTINCT user_key) AS unique_users, sum(size) AS size_sum
FROM ev GROUP BY 1, 2
"""

BOT_RATIO_BY_SITE_SQL = f"""{_EV}
SELECT {_bucket('event_time', FIVE_MINUTES)} AS window_start, site,
       count(*) FILTER (WHERE bot) AS bot_edits, count(*) FILTER (WHERE NOT bot) AS human_edits,
       count(*) FILTER (WHERE bot) / count(*) * 100.0 AS bot_percentage
FROM ev GROUP BY 1, 2
"""

EDIT_STATS_BY_TYPE_SQL = f"""{_EV}
SELECT {_bucket('event_time', MINUTE)} AS window_start, type, count(*) AS total_edits,
       count(DISTINCT user_key) AS unique_users, sum(size) / count(*) AS avg_edit_size
FROM ev GROUP BY 1, 2
"""

TOP_EDITORS_SQL = f"""{_EV}, per_user AS (
  SELECT {_bucket('event_time', HOUR)} AS hour_start, user_key, count(*) AS events,
         count(DISTINCT site) AS sites, count(*) FILTER (WHERE bot) AS bot_events
  FROM ev GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY events DESC, user_key) AS rank FROM per_user
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, user_key, events, sites, bot_events FROM ranked WHERE rank <= 10
"""

USER_ACTIVITY_SQL = f"""{_EV}
SELECT user_key, count(*) AS events, count(DISTINCT site) AS sites, count(*) FILTER (WHERE bot) AS bot_events,
       min(event_time) AS first_seen, max(event_time) AS last_seen, sum(size) AS size_sum
FROM ev GROUP BY 1
"""

REDELIVERED_EVENTS_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL})
SELECT id, count(*) AS records, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM dec WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

CONTESTED_PAGES_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL}), cut AS (
  SELECT *, split_part(substr(comment, strpos(comment, '[[Special:Contributions/') + 24), ']]', 1) AS undone
  FROM dec WHERE type = 'edit' AND title IS NOT NULL AND "user" IS NOT NULL AND contains(comment, 'Reverted edits by [[Special:Contributions/')
)
SELECT coalesce(server_name, 'unknown') AS site, title, count(*) AS reverts, count(DISTINCT "user") AS reverters,
       count(DISTINCT undone) AS reverted, min(event_time) AS first_revert, max(event_time) AS last_revert
FROM cut WHERE undone <> '' AND undone <> "user" GROUP BY 1, 2 HAVING count(DISTINCT "user") >= 2
"""

SPIKE_CAUSES_SQL = f"""
WITH dec AS ({DECODED_EVENTS_SQL}), ev AS (
  SELECT coalesce(server_name, 'unknown') AS site, epoch_us(event_time) // 60000000 AS m, title, coalesce("user", 'anonymous') AS u, type, bot FROM dec
), counts AS (SELECT site, m, count(*) AS n FROM ev GROUP BY 1, 2
), based AS (
  SELECT *, avg(n) OVER w AS baseline, list(m) OVER w AS past FROM counts WINDOW w AS (PARTITION BY site ORDER BY m ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), alerts AS (SELECT site, m AS alert, past, len(past) AS k FROM based WHERE n > 2.5 * baseline
), vals AS (
  SELECT site, m, 'title' AS dimension, title AS value FROM ev UNION ALL SELECT site, m, 'user', u FROM ev
  UNION ALL SELECT site, m, 'type', type FROM ev UNION ALL SELECT site, m, 'bot', CAST(bot AS VARCHAR) FROM ev
), sums AS (
  SELECT a.site, alert, k, dimension, value, count(*) FILTER (WHERE m = alert) AS edits, count(*) FILTER (WHERE m <> alert) AS before
  FROM alerts a JOIN vals v ON v.site = a.site AND (v.m = alert OR list_contains(past, v.m)) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT site, make_timestamp(alert * 60000000) AS window_start, dimension, value, edits, before / k AS usual, edits - before / k AS excess
FROM sums WHERE edits > 0
QUALIFY row_number() OVER (PARTITION BY site, alert, dimension ORDER BY edits * k - before DESC, edits DESC, value) = 1
"""
