"""DuckDB reference SQL for the output of each stream after it has processed all input."""

from wickwork.plans.common_sql import (
    BAR_SELECT_LIST,
    CANDLE_AGGREGATES,
    CHANGES_CTE,
    LATEST_MESSAGE_FIRST,
    OHLCV_AGGREGATES,
    NORMALIZED_BAR_SELECT_LIST,
    bar_time,
    build_changes_cte,
    each,
    to_decimal_price,
    qualify_first_per_record,
    json_integer,
    json_object,
    json_text,
)
from wickwork.plans.ingestion_sql import INGEST_FEED_RECORDS
from wickwork.plans.settings import (
    FEATURED_SYMBOL,
    FIRST_START_TIME,
    SCHEMA_CHANGE_TIME,
)
from wickwork.schemas import FEED_FIELDS

_ALL_VERSIONS = "(SELECT * FROM changes UNION ALL BY NAME SELECT * FROM served_bars)"
_LATEST_VERSIONS_CTES = f"""{CHANGES_CTE},
newest AS (SELECT {BAR_SELECT_LIST} FROM {_ALL_VERSIONS} {qualify_first_per_record(LATEST_MESSAGE_FIRST)})"""
_LATEST_VERSION_FIRST = "event_time DESC NULLS LAST, record_id DESC, topic_offset DESC, topic_partition DESC"
_FEED_RESPONSES_CTE = f"""
replies AS (
    SELECT feed_id, received_at, {json_text("doc", "$.symbol")} AS symbol,
        {bar_time(json_text("doc", "$.time"))} AS time
    FROM (SELECT *, {json_object("body")} AS doc FROM feed_records) WHERE symbol != ''
)"""

STREAM_UPSERT_BARS = f"WITH {_LATEST_VERSIONS_CTES} SELECT * FROM newest"

STREAM_RESUME_AFTER_STOP = f"""
WITH {CHANGES_CTE}
SELECT {BAR_SELECT_LIST} FROM changes WHERE broker_time >= TIMESTAMP '{FIRST_START_TIME}'
{qualify_first_per_record(LATEST_MESSAGE_FIRST)}
"""

STREAM_LATE_CHANGES = f"""
WITH {CHANGES_CTE}
SELECT {BAR_SELECT_LIST}, broker_time::DATE AS batch_date FROM {_ALL_VERSIONS}
{qualify_first_per_record(f"batch_date DESC NULLS LAST, {LATEST_MESSAGE_FIRST}")}
"""

STREAM_CANDLE_REFRESH = f"""
WITH {_LATEST_VERSIONS_CTES} SELECT symbol, time, {CANDLE_AGGREGATES} FROM newest GROUP BY symbol, time
"""

STREAM_LIVE_SHEETS = f"""
WITH {_LATEST_VERSIONS_CTES}
SELECT if(symbol = '{FEATURED_SYMBOL}', 'one_symbol', 'other_symbols') AS sheet, time, {CANDLE_AGGREGATES}
FROM newest WHERE symbol IS NOT NULL GROUP BY sheet, time
"""

STREAM_UPSERT_ENVELOPES = f"""
WITH {build_changes_cte("change_envelopes", "$.payload.after")},
deletes AS (
    SELECT {json_integer("doc", "$.payload.before.record_id")} AS record_id,
        min(broker_time) AS deleted_at, count(DISTINCT (topic_partition, topic_offset)) AS n
    FROM documents WHERE {json_text("doc", "$.payload.op")} = 'd' GROUP BY ALL
)
SELECT {BAR_SELECT_LIST}, deleted_at, coalesce(n, 0) AS n_deletes
FROM changes LEFT JOIN deletes USING (record_id) {qualify_first_per_record(LATEST_MESSAGE_FIRST)}
"""

STREAM_EVOLVE_SCHEMA = f"""
WITH {CHANGES_CTE},
newest AS (
    SELECT *, if(broker_time >= TIMESTAMP '{SCHEMA_CHANGE_TIME}', doc, NULL) AS renewed
    FROM {_ALL_VERSIONS} {qualify_first_per_record(LATEST_MESSAGE_FIRST)}
)
SELECT {BAR_SELECT_LIST}, {json_text("renewed", "$.payload.venue")} AS venue,
    CASE WHEN json_type(renewed, '$.payload.adjusted') = 'BOOLEAN'
        THEN json_extract_string(renewed, '$.payload.adjusted') = 'true' END AS adjusted
FROM newest
"""

STREAM_FEED_TO_SERVED = f"""
SELECT {BAR_SELECT_LIST} FROM (
    SELECT {NORMALIZED_BAR_SELECT_LIST}, true AS is_new FROM ({INGEST_FEED_RECORDS})
    UNION ALL SELECT {BAR_SELECT_LIST}, false FROM served_bars
) {qualify_first_per_record("event_time DESC NULLS LAST, is_new DESC")}
"""

STREAM_DEDUPLICATE_CHANGES = (
    f"WITH {CHANGES_CTE} SELECT DISTINCT {BAR_SELECT_LIST} FROM changes"
)

STREAM_FIVE_MINUTE_BARS = f"""
WITH {CHANGES_CTE},
minutes AS (
    SELECT * FROM changes WHERE {each("{0} IS NOT NULL", FEED_FIELDS, " AND ")}
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY {_LATEST_VERSION_FIRST}) = 1
)
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, time) AS bucket_start, {OHLCV_AGGREGATES},
    count(*) AS n_bars
FROM minutes GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
WITH {CHANGES_CTE}
SELECT {BAR_SELECT_LIST} FROM changes WHERE symbol IS NOT NULL AND time IS NOT NULL AND close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, {_LATEST_VERSION_FIRST}) = 1
"""

STREAM_PRICE_ALERTS = f"""
WITH RECURSIVE {CHANGES_CTE},
advancing AS (
    SELECT symbol, time, {to_decimal_price("close")} AS close FROM changes
    WHERE symbol IS NOT NULL AND time IS NOT NULL AND close > 0
    QUALIFY coalesce(time > max(time) OVER (
        PARTITION BY symbol ORDER BY broker_time, topic_partition, topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time) AS n FROM advancing
),
steps (symbol, n, time, close, former, anchor) AS (
    SELECT symbol, n, time, close, close, close FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.n, bar.time, bar.close, anchor,
        if(abs(bar.close - anchor) * 50 >= anchor, bar.close, anchor)
    FROM steps JOIN numbered AS bar ON bar.symbol = steps.symbol AND bar.n = steps.n + 1
)
SELECT symbol, time, close::DOUBLE AS close, former::DOUBLE AS anchor_close,
    if(anchor > former, 'up', 'down') AS direction
FROM steps WHERE anchor != former
"""

STREAM_QUALITY_GATE = f"""
WITH {CHANGES_CTE}
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS n_rows,
    count(*) - count(record_id) AS n_null_record_id, count(*) - count(time) AS n_null_time,
    count(*) FILTER (record_id IS NOT NULL AND time IS NOT NULL) AS n_passed,
    n_passed = n_rows AS success
FROM payloads GROUP BY hour_start
"""

STREAM_TOPIC_LAG = f"""
WITH {CHANGES_CTE},
lags AS (
    SELECT topic_partition,
        floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms,
        time_bucket(INTERVAL 5 MINUTE, broker_time) - to_minutes(unnest([0, 5])) AS span_start
    FROM changes WHERE event_time IS NOT NULL
)
SELECT topic_partition, span_start, count(*) AS n_rows, avg(lag_ms) AS mean_lag_ms,
    max(lag_ms) AS max_lag_ms, count(*) FILTER (lag_ms > 30000) AS n_slow
FROM lags GROUP BY ALL
"""

STREAM_FEED_SESSIONS = f"""
WITH {_FEED_RESPONSES_CTE},
pauses AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY symbol ORDER BY received_at)
        AS pause
    FROM replies
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
        OVER (PARTITION BY symbol ORDER BY received_at) AS session_no
    FROM pauses
)
SELECT symbol, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS n_records
FROM numbered GROUP BY symbol, session_no
"""

STREAM_FEED_DELIVERY = f"""
WITH {CHANGES_CTE}, {_FEED_RESPONSES_CTE}
SELECT feed_id, replies.symbol, replies.time, count(broker_time) > 0 AS delivered,
    min(broker_time) AS delivered_at
FROM replies LEFT JOIN changes ON changes.symbol = replies.symbol AND changes.time = replies.time
    AND broker_time BETWEEN received_at AND received_at + INTERVAL 30 SECOND
WHERE replies.time IS NOT NULL GROUP BY ALL
"""
