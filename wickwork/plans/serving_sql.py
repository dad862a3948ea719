"""DuckDB reference SQL for the served table maintenance queries."""

from wickwork.operators.lineage import format_commit_time
from wickwork.plans.common_sql import (
    BAR_SELECT_LIST,
    CHANGES_CTE,
    LATEST_MESSAGE_FIRST,
    NORMALIZED_BAR_SELECT_LIST,
    build_changes_cte,
    qualify_first_per_record,
    json_integer,
    json_text,
)
from wickwork.plans.settings import RUN_TIME

_RECORD_KEY_WINDOW = "OVER (PARTITION BY symbol, record_id)"
_LANDING_AND_SERVED_CTE = f"""
both_tables AS (
    SELECT {NORMALIZED_BAR_SELECT_LIST}, true AS from_landing FROM landing_bars
    UNION ALL SELECT {BAR_SELECT_LIST}, false FROM served_bars
)"""

UPSERT_INCOMING_WINS = f"""
WITH {CHANGES_CTE}
SELECT {BAR_SELECT_LIST}, CASE WHEN topic_offset IS NULL THEN 'kept'
    WHEN bool_or(topic_offset IS NULL) {_RECORD_KEY_WINDOW} THEN 'replaced' ELSE 'inserted' END AS outcome
FROM (SELECT * FROM changes UNION ALL BY NAME SELECT * FROM served_bars)
{qualify_first_per_record(f"topic_offset IS NULL, {LATEST_MESSAGE_FIRST}")}
"""

UPSERT_NEWEST_WINS = f"""
WITH {_LANDING_AND_SERVED_CTE}
SELECT {BAR_SELECT_LIST}, CASE WHEN count(*) {_RECORD_KEY_WINDOW} = 1 THEN if(from_landing, 'inserted', 'kept')
    ELSE if(from_landing, 'replaced', 'stale') END AS outcome
FROM both_tables {qualify_first_per_record("event_time DESC NULLS LAST, from_landing DESC")}
"""

UPSERT_FROM_ENVELOPES = f"""
WITH {build_changes_cte("change_envelopes", "$.payload.after")},
deletes AS (
    SELECT {json_integer("doc", "$.payload.before.record_id")} AS deleted_id
    FROM documents WHERE {json_text("doc", "$.payload.op")} = 'd'
)
SELECT {BAR_SELECT_LIST}, EXISTS (SELECT 1 FROM deletes WHERE deleted_id = record_id) AS deleted_at_source
FROM changes {qualify_first_per_record(LATEST_MESSAGE_FIRST)}
"""

COMPACT_SERVED_TABLE = f"""
SELECT {BAR_SELECT_LIST}, commit_time FROM (
    SELECT {NORMALIZED_BAR_SELECT_LIST}, '{format_commit_time(RUN_TIME)}' AS commit_time, true AS from_landing
    FROM landing_bars
    UNION ALL SELECT {BAR_SELECT_LIST}, commit_time, false FROM served_bars
) {qualify_first_per_record("event_time DESC NULLS LAST, from_landing DESC")}
"""

REPARTITION_BY_SYMBOL_AND_MONTH = """
SELECT symbol, strftime(time, '%Y-%m') AS bar_month, count(*) AS n_rows,
    min(record_id) AS min_record_id, max(record_id) AS max_record_id,
    min(time) AS first_time, max(time) AS last_time
FROM served_bars GROUP BY ALL
"""

REFRESH_EXTRACT = "SELECT * FROM served_bars"

RECONCILE_LANDING_AND_SERVED = f"""
WITH {_LANDING_AND_SERVED_CTE},
records AS (
    SELECT symbol, count(*) AS n_tables, count(DISTINCT ({BAR_SELECT_LIST})) AS n_forms,
        bool_or(from_landing) AS in_landing
    FROM both_tables GROUP BY symbol, record_id
)
SELECT symbol, count(*) FILTER (n_tables = 2 AND n_forms = 1) AS n_equal,
    count(*) FILTER (n_forms = 2) AS n_different,
    count(*) FILTER (n_tables = 1 AND in_landing) AS n_only_landing,
    count(*) FILTER (NOT in_landing) AS n_only_served
FROM records GROUP BY symbol
"""

DEDUPLICATE_BARS = f"""
SELECT {BAR_SELECT_LIST}, count(*) OVER (PARTITION BY symbol, time) AS n_copies
FROM served_bars WHERE symbol IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, time ORDER BY event_time DESC NULLS LAST, record_id DESC) = 1
"""

SUMMARIZE_COMMIT_ACTIVITY = """
SELECT commit_time, count(*) AS n_rows, count(DISTINCT partition_path) AS n_partitions,
    count(DISTINCT file_name) AS n_files, min(time) AS oldest_bar, max(time) AS newest_bar,
    (sum(count(*)) OVER (ORDER BY commit_time))::BIGINT AS rows_so_far
FROM served_bars GROUP BY commit_time
"""

FIND_DUPLICATE_RECORD_IDS = """
SELECT record_id, symbol, time, event_time, count(*) OVER (PARTITION BY record_id) AS n_rows,
    row_number() OVER (PARTITION BY record_id ORDER BY commit_time DESC,
        event_time DESC NULLS LAST, symbol DESC NULLS LAST) = 1 AS is_latest
FROM served_bars QUALIFY n_rows > 1
"""
