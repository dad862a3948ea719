"""Shared DuckDB SQL fragments: expressions, select lists and common table expressions (CTEs)."""

from wickwork.schemas import BAR_COLUMNS, OHLCV_COLUMNS, PRICE_COLUMNS

BAR_SELECT_LIST = ", ".join(BAR_COLUMNS)
LATEST_MESSAGE_FIRST = (
    "event_time DESC NULLS LAST, topic_offset DESC, topic_partition DESC"
)


def each(template: str, columns: tuple[str, ...], separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in columns)


def to_decimal_price(price: str) -> str:
    """Build SQL that rounds a double to ``DECIMAL(18, 4)`` via its shortest string representation."""
    return f"CAST(CAST({price} AS VARCHAR) AS DECIMAL(18, 4))"


def json_integer(document: str, path: str) -> str:
    """Build SQL that returns the value at ``path`` if it is a 64-bit JSON integer, else NULL."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string({document}, '{path}') AS BIGINT) END"""


def json_number(document: str, path: str) -> str:
    """Build SQL that returns the value at ``path`` if it is a JSON number, else NULL."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(json_extract_string({document}, '{path}') AS DOUBLE) END"""


def json_text(document: str, path: str) -> str:
    """Build SQL that returns the value at ``path`` if it is a JSON string, else NULL."""
    return f"""CASE WHEN json_type({document}, '{path}') = 'VARCHAR'
        THEN json_extract_string({document}, '{path}') END"""


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a single valid JSON object, else NULL."""
    return f"CASE WHEN TRY(json_type({text})) = 'OBJECT' THEN {text} END"


def bar_time(text: str) -> str:
    """Build SQL that parses ``text`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp (NULL if invalid)."""
    pattern = r" *\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN TRY_CAST(trim({text}) AS TIMESTAMP) END"""


def parse_finite_double(text: str) -> str:
    """Build SQL that parses decimal ``text`` as a finite double (NULL if invalid)."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


NORMALIZED_BAR_SELECT_LIST = f"""record_id, time, {each(to_decimal_price("{0}") + "::DOUBLE AS {0}", PRICE_COLUMNS)},
    TRY_CAST(trunc(volume) AS BIGINT) AS volume, nullif(symbol, '') AS symbol, event_time"""


def build_changes_cte(table: str, path: str) -> str:
    """Build the CTEs that decode a topic table.

    ``documents`` adds each message's valid JSON as ``doc``, and ``changes`` holds the
    normalized bars found at ``path``.
    """
    return f"""
documents AS (
    SELECT *, {json_object("text")} AS doc FROM (SELECT *, TRY(decode(value)) AS text FROM {table})
),
payloads AS (
    SELECT topic_partition, topic_offset, broker_time, doc,
        {json_integer("doc", path + ".record_id")} AS record_id,
        epoch_ms({json_integer("doc", path + ".time")}) AS time,
        {each(json_number("doc", path + ".{0}") + " AS {0}", OHLCV_COLUMNS)},
        {json_text("doc", path + ".symbol")} AS symbol,
        epoch_ms({json_integer("doc", path + ".event_time")}) AS event_time
    FROM documents
),
changes AS (
    SELECT topic_partition, topic_offset, broker_time, doc, {NORMALIZED_BAR_SELECT_LIST}
    FROM payloads WHERE record_id IS NOT NULL
)"""


CHANGES_CTE = build_changes_cte("change_messages", "$.payload")

CLEAN_BARS_CTE = """
clean AS (
    SELECT *, time::DATE AS bar_date FROM served_bars
    WHERE symbol IS NOT NULL AND time IS NOT NULL
        AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, time ORDER BY event_time DESC NULLS LAST, record_id DESC) = 1
)"""


def qualify_first_per_record(order_by: str) -> str:
    """Build a QUALIFY clause that keeps each record's first row in the given order."""
    return f"QUALIFY row_number() OVER (PARTITION BY symbol, record_id ORDER BY {order_by}) = 1"


CANDLE_AGGREGATES = f"""avg(open) AS avg_open, avg(low) AS avg_low,
    sum({to_decimal_price("low")})::DOUBLE AS sum_low,
    (sum({to_decimal_price("close")}) - sum({to_decimal_price("open")}))::DOUBLE AS body,
    (sum({to_decimal_price("high")}) - sum({to_decimal_price("low")}))::DOUBLE AS wick,
    avg_open + body AS body_end, avg_low + wick AS wick_end,
    CASE WHEN body < 0 THEN 'down' WHEN body >= 0 THEN 'up' END AS direction,
    count(*) AS n_bars"""

OHLCV_AGGREGATES = """arg_min(open, time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, time) AS close, sum(volume)::BIGINT AS volume"""
