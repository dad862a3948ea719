"""DuckDB reference SQL for the ingestion queries."""

from wickwork.plans.common_sql import (
    BAR_SELECT_LIST,
    CANDLE_AGGREGATES,
    bar_time,
    parse_finite_double,
    each,
    to_decimal_price,
    json_object,
    json_text,
)
from wickwork.plans.settings import RUN_TIME
from wickwork.schemas import HISTORY_FIELDS, OHLCV_COLUMNS, PRICE_COLUMNS

_HISTORY_SELECT_LIST = ", ".join(HISTORY_FIELDS)
_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 6)
_UNQUOTE_TEMPLATE = (
    """replace(regexp_replace(fields.{0}, '^"|"$', '', 'g'), '""', '"')"""
)
_REPLAY_ORDER = "time, file_id, line_no DESC"
_REJECTION_CASES = f"""WHEN time IS NULL THEN 'bad_time'
    WHEN {each("{0} IS NULL", OHLCV_COLUMNS, " OR ")} THEN 'bad_number'
    WHEN length(symbol) > 40 THEN 'long_symbol'"""

_LINES_CTE = f"""
split AS (
    SELECT *, regexp_full_match(line, '{_CSV_LINE_PATTERN}') AS has_six,
        regexp_extract(line, '^{_CSV_LINE_PATTERN}$', {list(HISTORY_FIELDS)}) AS fields
    FROM history_lines WHERE line_no > 0
),
typed AS (
    SELECT file_id, line_no, symbol, line, has_six, {bar_time(_UNQUOTE_TEMPLATE.format("time"))} AS time,
        {each(parse_finite_double(_UNQUOTE_TEMPLATE) + " AS {0}", OHLCV_COLUMNS)}
    FROM split
),
judged AS (
    SELECT *, CASE WHEN NOT has_six THEN 'field_count' {_REJECTION_CASES} END AS reason FROM typed
),
good AS (
    SELECT symbol,
        row_number() OVER (PARTITION BY symbol ORDER BY {_REPLAY_ORDER}) - 1 AS bar_position,
        file_id, line_no, {_HISTORY_SELECT_LIST}
    FROM judged WHERE reason IS NULL
)"""

_REPLIES_CTE = f"""
typed AS (
    SELECT *, {bar_time(json_text("doc", "$.time"))} AS time,
        {each(parse_finite_double(json_text("doc", "$.{0}")) + " AS {0}", OHLCV_COLUMNS)},
        {json_text("doc", "$.symbol")} AS symbol
    FROM (SELECT *, {json_object("body")} AS doc FROM feed_records)
),
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'unparsable'
        WHEN json_type(doc, '$.symbol') NOT IN ('VARCHAR', 'NULL') THEN 'bad_symbol'
        {_REJECTION_CASES} END AS reason
    FROM typed
)"""

LOAD_HISTORY_FILES = f"""
WITH {_LINES_CTE}
SELECT row_number() OVER (ORDER BY {_REPLAY_ORDER}) AS record_id, {_HISTORY_SELECT_LIST}, symbol,
    TIMESTAMP '{RUN_TIME}' AS event_time, file_id, line_no
FROM good
"""

INGEST_FEED_RECORDS = f"""
WITH {_REPLIES_CTE}
SELECT (SELECT coalesce(max(record_id), 0) FROM landing_bars)
        + row_number() OVER (ORDER BY received_at, feed_id) AS record_id,
    {_HISTORY_SELECT_LIST}, symbol, date_trunc('second', received_at) AS event_time, feed_id
FROM judged WHERE reason IS NULL
"""

CAPTURE_LANDING_CHANGES = f"""
SELECT CASE WHEN record_id IN (SELECT record_id FROM landing_bars_prior)
    THEN 'update' ELSE 'insert' END AS op, *
FROM (SELECT {BAR_SELECT_LIST} FROM landing_bars EXCEPT SELECT {BAR_SELECT_LIST} FROM landing_bars_prior)
UNION ALL
SELECT 'delete', {BAR_SELECT_LIST} FROM landing_bars_prior ANTI JOIN landing_bars USING (record_id)
"""

HISTORY_TO_CANDLES = f"""
WITH {_LINES_CTE},
bars AS (
    SELECT nullif(symbol, '') AS symbol, time, {each(to_decimal_price("{0}") + "::DOUBLE AS {0}", PRICE_COLUMNS)}
    FROM good
)
SELECT symbol, time, {CANDLE_AGGREGATES} FROM bars GROUP BY symbol, time
"""

QUARANTINE_HISTORY_LINES = f"""
WITH {_LINES_CTE}
SELECT file_id, line_no, symbol, line, reason FROM judged WHERE reason IS NOT NULL
"""

QUARANTINE_FEED_RECORDS = f"""
WITH {_REPLIES_CTE}
SELECT feed_id, received_at, body, reason FROM judged WHERE reason IS NOT NULL
"""

NUMBER_HISTORY_BARS = f"WITH {_LINES_CTE} SELECT * FROM good"

LOOKUP_BARS_BY_POSITION = f"""
WITH {_LINES_CTE}
SELECT request_id, symbol, bar_position, file_id IS NOT NULL AS found, {_HISTORY_SELECT_LIST}
FROM bar_requests LEFT JOIN good USING (symbol, bar_position)
"""

NEXT_BARS_FROM_CURSOR = f"""
WITH {_LINES_CTE}
SELECT request_id, good.symbol, good.bar_position, {_HISTORY_SELECT_LIST}
FROM bar_requests AS request JOIN good ON good.symbol = request.symbol
    AND good.bar_position >= request.bar_position AND good.bar_position - 9 <= request.bar_position
WHERE request.bar_position >= 0
"""

BACKFILL_MISSING_BARS = f"""
WITH {_LINES_CTE},
offered AS (SELECT nullif(symbol, '') AS symbol, {_HISTORY_SELECT_LIST}, file_id, line_no FROM good)
SELECT * FROM offered
WHERE NOT EXISTS (
    SELECT 1 FROM served_bars AS served
    WHERE served.symbol IS NOT DISTINCT FROM offered.symbol AND served.time = offered.time)
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY file_id DESC, line_no) = 1
"""

CONFLICTING_HISTORY_DOWNLOADS = f"""
WITH {_LINES_CTE}
SELECT symbol, time, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
    count(DISTINCT (open, high, low, close, volume)) AS n_variants,
    min(close) AS min_close, max(close) AS max_close,
    min(volume) AS min_volume, max(volume) AS max_volume
FROM good GROUP BY symbol, time HAVING n_variants > 1
"""
