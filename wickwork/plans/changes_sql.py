"""DuckDB reference SQL for the change message queries."""

from wickwork.plans.common_sql import (
    BAR_SELECT_LIST,
    CANDLE_AGGREGATES,
    CHANGES_CTE,
    LATEST_MESSAGE_FIRST,
    build_changes_cte,
    qualify_first_per_record,
    json_object,
    json_text,
)
from wickwork.plans.settings import FEATURED_SYMBOL

_ARRIVAL_WINDOW = (
    "PARTITION BY record_id ORDER BY broker_time, topic_offset, topic_partition"
)


def _leaf_types_sql(group_column: str, source_sql: str) -> str:
    """Build a query inferring JSON leaf types per group from the source's ``text`` column."""
    return rf"""
WITH documents AS (SELECT {group_column}, {json_object("text")} AS doc FROM ({source_sql})),
nodes AS (
    SELECT {group_column}, regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
        nullif(node.type, 'NULL') AS kind, node.value
    FROM documents, json_tree(doc) AS node
),
padded AS (
    SELECT {group_column}, path, kind FROM nodes
    UNION ALL SELECT {group_column}, path || '[]', NULL FROM nodes WHERE value::VARCHAR = '[]'
)
SELECT {group_column}, path, CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
    WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
    WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS data_type
FROM padded GROUP BY {group_column}, path
HAVING (bool_and(kind = 'OBJECT') OR bool_and(kind = 'ARRAY')) IS NOT TRUE
"""


def _normalize_json_type(json_type: str) -> str:
    return f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN {json_type} = 'VARCHAR' THEN 'string' ELSE lower({json_type}) END"""


DECODE_CHANGE_MESSAGES = f"WITH {CHANGES_CTE} SELECT topic_partition, topic_offset, {BAR_SELECT_LIST} FROM changes"

QUARANTINE_BAD_MESSAGES = f"""
WITH {CHANGES_CTE}
SELECT topic_partition, topic_offset, broker_time,
    CASE WHEN value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'unparsable'
        WHEN json_type(doc, '$.payload') = 'OBJECT' THEN 'no_key' ELSE 'no_payload' END AS reason,
    octet_length(value) AS n_bytes, count(*) AS n_deliveries
FROM documents ANTI JOIN changes USING (topic_partition, topic_offset)
GROUP BY ALL
"""

DECODE_CHANGE_ENVELOPES = f"""
WITH {build_changes_cte("change_envelopes", "$.payload.after")}
SELECT topic_partition, topic_offset, {json_text("doc", "$.payload.op")} AS op, {BAR_SELECT_LIST} FROM changes
"""

INFER_MESSAGE_SCHEMA = _leaf_types_sql(
    "sample_name", "SELECT sample_name, body AS text FROM message_samples"
)

INFER_TOPIC_SCHEMA = _leaf_types_sql(
    "topic",
    """SELECT 'change_messages' AS topic, TRY(decode(value)) AS text FROM change_messages
    UNION ALL SELECT 'change_envelopes', TRY(decode(value)) FROM change_envelopes""",
)

MESSAGE_SCHEMA_DRIFT = f"""
WITH {CHANGES_CTE},
live AS (
    SELECT DISTINCT topic_partition, topic_offset, broker_time,
        json_extract(doc, '$.payload') AS payload,
        (SELECT json_extract(body, '$.payload') FROM message_samples WHERE sample_name = 'flat')
            AS expected
    FROM documents WHERE json_type(doc, '$.payload') = 'OBJECT'
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(payload) || json_keys(expected))) AS field_name
    FROM live
),
kinds AS (
    SELECT broker_time, field_name,
        coalesce({_normalize_json_type("json_type(payload, '/' || field_name)")}, 'absent') AS kind,
        {_normalize_json_type("json_type(expected, '/' || field_name)")} AS expected_kind
    FROM fields
)
SELECT field_name, kind,
    CASE WHEN expected_kind IS NULL THEN 'new' WHEN kind = 'absent' THEN 'missing'
        WHEN kind IN ('null', expected_kind) THEN 'ok' ELSE 'retyped' END AS status,
    count(*) AS n_messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM kinds GROUP BY ALL
"""

LATEST_CHANGE_PER_KEY = f"""
WITH {CHANGES_CTE}
SELECT {BAR_SELECT_LIST}, topic_partition, topic_offset,
    count(*) OVER (PARTITION BY symbol, record_id) AS n_messages
FROM (SELECT DISTINCT * FROM changes) {qualify_first_per_record(LATEST_MESSAGE_FIRST)}
"""

MESSAGES_TO_CANDLES = f"""
WITH {CHANGES_CTE},
winners AS (SELECT * FROM changes {qualify_first_per_record(LATEST_MESSAGE_FIRST)})
SELECT time, {CANDLE_AGGREGATES} FROM winners WHERE symbol = '{FEATURED_SYMBOL}' GROUP BY time
"""

AUDIT_TOPIC_OFFSETS = """
WITH messages AS (
    SELECT topic_partition, topic_offset, count(*) AS n_rows,
        coalesce(topic_offset - 1 - lag(topic_offset) OVER (
            PARTITION BY topic_partition ORDER BY topic_offset), 0) AS gap,
        value IS NOT NULL AND row_number() OVER (
            PARTITION BY topic_partition, value ORDER BY topic_offset) > 1 AS resent
    FROM change_messages GROUP BY topic_partition, topic_offset, value
)
SELECT topic_partition, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_messages,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap,
    count(*) FILTER (resent) AS n_resent
FROM messages GROUP BY topic_partition
"""

RECORD_VERSION_HISTORY = f"""
WITH {CHANGES_CTE},
versions AS (
    SELECT * FROM changes QUALIFY row({BAR_SELECT_LIST}) IS DISTINCT FROM lag(row({BAR_SELECT_LIST})) OVER ({_ARRIVAL_WINDOW})
)
SELECT {BAR_SELECT_LIST}, row_number() OVER ({_ARRIVAL_WINDOW}) AS version_no, broker_time AS valid_from,
    lead(broker_time) OVER ({_ARRIVAL_WINDOW}) AS valid_to
FROM versions
"""

APPROX_BUSIEST_SYMBOLS = f"""
WITH {CHANGES_CTE}
SELECT symbol, count(*) AS approx_messages, (SELECT count(symbol) FROM changes) AS n_total
FROM changes WHERE symbol IS NOT NULL GROUP BY symbol HAVING approx_messages * 100 > n_total
"""


def _envelope_rows_sql(image: str) -> str:
    """Build a subquery returning distinct envelopes that have a ``payload.<image>`` row, with that row."""
    return f"""(
        WITH {build_changes_cte("change_envelopes", f"$.payload.{image}")}
        SELECT DISTINCT doc, record_id AS {image}_id, row({BAR_SELECT_LIST}) AS {image}_row FROM changes
    )"""


AUDIT_LOST_CHANGES = f"""
WITH first_copies AS (
    SELECT *, TRY(decode(value)) AS doc FROM change_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY value ORDER BY broker_time, topic_offset, topic_partition) = 1
),
keyed AS (
    SELECT *, coalesce(after_id, before_id) AS record_id FROM first_copies
    LEFT JOIN {_envelope_rows_sql("before")} USING (doc) LEFT JOIN {_envelope_rows_sql("after")} USING (doc)
),
chained AS (SELECT *, lag(after_row) OVER ({_ARRIVAL_WINDOW}) AS prior_row FROM keyed)
SELECT topic_partition, topic_offset, broker_time, record_id,
    if(prior_row IS NULL, 'no_prior_row', 'row_differs') AS finding
FROM chained WHERE before_id IS NOT NULL AND prior_row IS DISTINCT FROM before_row
"""
