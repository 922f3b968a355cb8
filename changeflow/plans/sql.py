"""Index of the reference SQL: job name -> DuckDB SQL stating its result."""

from changeflow.plans import archive_sql as A
from changeflow.plans import events_sql as E
from changeflow.plans import serving_sql as S

ORACLE_SQL = {
    "decode_change_records": E.DECODED_EVENTS_SQL,
    "normalized_events": E.NORMALIZED_EVENTS_SQL,
    "edit_stats": E.EDIT_STATS_SQL,
    "wiki_counts": E.WIKI_COUNTS_SQL,
    "top_wikis": E.TOP_WIKIS_SQL,
    "wiki_window_summary": E.WIKI_WINDOW_SUMMARY_SQL,
    "bot_ratio": E.BOT_RATIO_SQL,
    "spike_baseline": E.SPIKE_BASELINE_SQL,
    "site_minute_activity": E.SITE_MINUTE_ACTIVITY_SQL,
    "bot_ratio_by_site": E.BOT_RATIO_BY_SITE_SQL,
    "edit_stats_by_type": E.EDIT_STATS_BY_TYPE_SQL,
    "top_editors": E.TOP_EDITORS_SQL,
    "user_activity": E.USER_ACTIVITY_SQL,
    "redelivered_events": E.REDELIVERED_EVENTS_SQL,
    "contested_pages": E.CONTESTED_PAGES_SQL,
    "spike_causes": E.SPIKE_CAUSES_SQL,
    "shared_editors": A.SHARED_EDITORS_SQL,
    "gateway_restart": S.GATEWAY_RESTART_SQL,
    "site_sessions": A.SITE_SESSIONS_SQL,
    "trending_pages": A.TRENDING_PAGES_SQL,
    "editor_retention": A.EDITOR_RETENTION_SQL,
    "active_editors": A.ACTIVE_EDITORS_SQL,
    "archive_changes": A.ARCHIVE_CHANGES_SQL,
    "stats_history": S.STATS_HISTORY_SQL,
    "bot_ratio_history": S.BOT_RATIO_HISTORY_SQL,
    "snapshot_range": S.SNAPSHOT_RANGE_SQL,
    "latest_snapshot": S.LATEST_SNAPSHOT_SQL,
    "snapshot_retention": S.SNAPSHOT_RETENTION_SQL,
    "stale_snapshots": S.STALE_SNAPSHOTS_SQL,
    "snapshot_gaps": S.SNAPSHOT_GAPS_SQL,
}
