"""DuckDB reference SQL for the exact (non-approximate) data quality queries."""

from wickwork.plans.common_sql import (
    BAR_SELECT_LIST,
    CLEAN_BARS_CTE,
    each,
    to_decimal_price,
)
from wickwork.plans.settings import CANDIDATE_KEYS, RUN_TIME
from wickwork.schemas import BAR_COLUMNS, LINEAGE_COLUMNS, OHLCV_COLUMNS, PRICE_COLUMNS

_COLUMN_COUNTS_TEMPLATE = """SELECT '{0}' AS column_name, count(*) - count({0}) AS n_nulls,
    count({0}) - count(DISTINCT {0}) AS n_repeats FROM served_bars"""

_DRAFT_RULES_TEMPLATE = """
SELECT '{0}' AS column_name, 'column_type' AS rule_type, NULL::BIGINT AS observed
UNION ALL SELECT '{0}', 'not_null', count(*) - count({0}) FROM served_bars
    HAVING (SELECT count(*) = count({0}) FROM batch)
UNION ALL SELECT '{0}', 'unique', count({0}) - count(DISTINCT {0}) FROM served_bars
    HAVING (SELECT count({0}) = count(DISTINCT {0}) FROM batch)"""

_RULE_RESULTS_CTES = f"""
columns AS (
    SELECT column_name, replace(column_type, 'VARCHAR', 'STRING') AS actual_type, n_nulls, n_repeats
    FROM (DESCRIBE served_bars)
    JOIN ({each(_COLUMN_COUNTS_TEMPLATE, BAR_COLUMNS + LINEAGE_COLUMNS, " UNION ALL ")}) USING (column_name)
),
observations AS (
    SELECT *, CASE rule_type WHEN 'column_count' THEN (SELECT count(*) FROM columns)
        WHEN 'not_empty' THEN (SELECT count(*) FROM served_bars)
        WHEN 'not_null' THEN n_nulls WHEN 'unique' THEN n_repeats END AS observed
    FROM rules LEFT JOIN columns USING (column_name)
),
judged AS (
    SELECT *, coalesce(CASE WHEN rule_no = 0 THEN true
        WHEN rule_type = 'column_count' THEN (min_value IS NULL OR observed >= min_value)
            AND (max_value IS NULL OR observed <= max_value)
        WHEN rule_type = 'not_empty' THEN observed > 0
        WHEN rule_type IN ('not_null', 'unique') THEN observed = 0
        WHEN rule_type = 'column_exists' THEN actual_type IS NOT NULL
        WHEN rule_type = 'column_type' THEN actual_type = upper(type_name) END, false) AS success
    FROM observations
)"""

RUN_QUALITY_CHECKPOINT = f"""
WITH rules (rule_no, rule_type, column_name, type_name, min_value, max_value) AS (VALUES
    (1, 'column_count', NULL, NULL, 1, 10000000),
    (2, 'not_null', 'record_id', NULL, NULL, NULL),
    (3, 'column_exists', 'volume', NULL, NULL, NULL),
    (4, 'not_null', 'time', NULL, NULL, NULL),
    (5, 'column_type', 'time', 'TIMESTAMP', NULL, NULL)
), {_RULE_RESULTS_CTES}
SELECT '{RUN_TIME:%Y%m%d-%H%M%S}-bars' AS run_name, rule_no AS check_no, rule_type, column_name,
    observed, success, bool_and(success) OVER () AS suite_success
FROM judged
"""

RUN_DECLARED_SUITES = f"""
WITH rules AS (
    SELECT suite_name, generate_subscripts(rules, 1) AS rule_no, unnest(rules, recursive := true)
    FROM quality_suites
    UNION ALL BY NAME SELECT suite_name, 0 AS rule_no FROM quality_suites WHERE len(rules) = 0
), {_RULE_RESULTS_CTES}
SELECT suite_name, rule_no::INTEGER AS rule_no, rule_type, column_name, observed, success,
    bool_and(success) OVER (PARTITION BY suite_name) AS suite_success
FROM judged
"""

VALIDATION_RUN_HISTORY = """
WITH runs AS (
    SELECT day, count(*) AS n_rows, count(*) - count(record_id) AS null_ids,
        count(*) - count(time) AS null_times, null_ids + null_times = 0 AS success
    FROM (SELECT DISTINCT commit_time[:8] AS day FROM served_bars)
    JOIN served_bars ON commit_time[:8] <= day
    GROUP BY day
)
SELECT day || '-235959-bars' AS run_name, n_rows,
    (null_ids > 0)::BIGINT + (null_times > 0)::BIGINT AS n_failed,
    null_ids + null_times AS n_unexpected, success,
    NOT success AND lag(success, 1, true) OVER (ORDER BY day) AS newly_failing
FROM runs
"""

SAMPLE_FOR_SUITE_DRAFTING = f"""
SELECT {BAR_SELECT_LIST} FROM served_bars ORDER BY record_id, symbol NULLS FIRST LIMIT 1000
"""

DRAFT_QUALITY_SUITE = f"""
WITH batch AS ({SAMPLE_FOR_SUITE_DRAFTING})
SELECT *, coalesce(observed = 0, true) AS success
FROM ({each(_DRAFT_RULES_TEMPLATE, BAR_COLUMNS, " UNION ALL ")})
"""

INCONSISTENT_BARS = f"""
SELECT symbol, record_id, time, fault FROM (
    SELECT symbol, record_id, time,
        {each("{0} IS NULL", OHLCV_COLUMNS, " OR ")} AS missing_value,
        {each("{0} <= 0", PRICE_COLUMNS, " OR ")} AS non_positive_price,
        high < low AS high_below_low,
        low <= high AND (open < low OR open > high OR close < low OR close > high) AS outside_range,
        volume < 0 AS negative_volume,
        event_time < time AS inserted_before_time
    FROM served_bars
) UNPIVOT (broken FOR fault IN (missing_value, non_positive_price, high_below_low, outside_range,
    negative_volume, inserted_before_time))
WHERE broken
"""

MISSING_MINUTE_GAPS = """
WITH minutes AS (
    SELECT DISTINCT symbol, date_trunc('minute', time) AS present FROM served_bars
    WHERE symbol IS NOT NULL AND time IS NOT NULL
),
steps AS (
    SELECT *, lead(present) OVER (PARTITION BY symbol, present::DATE ORDER BY present) AS resumed
    FROM minutes
)
SELECT symbol, present + INTERVAL 1 MINUTE AS gap_start, resumed - INTERVAL 1 MINUTE AS gap_end,
    date_diff('minute', present, resumed) - 1 AS n_minutes
FROM steps WHERE n_minutes > 0
"""

FROZEN_PRICE_RUNS = f"""
WITH {CLEAN_BARS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time)
        - row_number() OVER (PARTITION BY symbol, open, high, low, close ORDER BY time) AS island
    FROM clean
)
SELECT symbol, min(time) AS run_start, max(time) AS run_end, count(*) AS n_bars, close,
    sum(volume)::BIGINT AS total_volume
FROM islands GROUP BY symbol, open, high, low, close, island HAVING n_bars >= 5
"""

PRICE_SPIKES = f"""
WITH {CLEAN_BARS_CTE},
judged AS (
    SELECT *, median({to_decimal_price("close")}::DECIMAL(18, 5)) OVER (PARTITION BY symbol, bar_date
        ORDER BY time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS middle
    FROM clean
)
SELECT symbol, time, record_id, close, middle::DOUBLE AS local_median,
    close / local_median - 1 AS deviation
FROM judged WHERE abs({to_decimal_price("close")} - middle) * 10 > middle
"""

SYMBOL_FRESHNESS = """
WITH timed AS (
    SELECT symbol, time, max(time) OVER () AS newest,
        max(time) OVER (PARTITION BY symbol ORDER BY record_id) AS reached
    FROM served_bars WHERE time IS NOT NULL
)
SELECT symbol, count(*) AS n_rows, max(time) AS last_time,
    (epoch_us(max(newest)) - epoch_us(max(time))) // 1000000 AS seconds_behind,
    count(*) FILTER (time < reached) AS n_out_of_order
FROM timed GROUP BY symbol
"""

CHECK_COMPOSITE_KEYS = " UNION ALL ".join(f"""
SELECT '{",".join(key)}' AS key_columns, coalesce(sum(n), 0)::BIGINT AS n_checked,
    n_checked - count(*) AS observed, count(*) FILTER (n > 1) AS n_repeated,
    coalesce(max(n), 0) AS max_copies, observed = 0 AS success
FROM (
    SELECT count(*) AS n FROM served_bars
    WHERE {each("{0} IS NOT NULL", key, " OR ")} GROUP BY {", ".join(key)}
)""" for key in CANDIDATE_KEYS)
