"""DuckDB reference SQL for the technical indicator and market summary queries."""

from wickwork.plans.common_sql import CLEAN_BARS_CTE, OHLCV_AGGREGATES

_SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY time"
_DAY_WINDOW = "PARTITION BY symbol, bar_date ORDER BY time"

_NUMBERED_BARS_CTE = f"""{CLEAN_BARS_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER ({_SYMBOL_WINDOW}) AS n, close - lag(close) OVER ({_SYMBOL_WINDOW}) AS change
    FROM clean
)"""

_CORRELATIONS_CTE = f"""{CLEAN_BARS_CTE},
returns AS (
    SELECT symbol, bar_date,
        median(close) / lag(median(close)) OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS move
    FROM clean GROUP BY symbol, bar_date QUALIFY move IS NOT NULL
),
pairs AS (
    SELECT own.symbol, other.symbol AS peer, count(*) AS n_days,
        corr(own.move, other.move) AS correlation
    FROM returns AS own
    JOIN returns AS other ON own.bar_date = other.bar_date AND own.symbol != other.symbol
    GROUP BY own.symbol, other.symbol
    HAVING n_days >= 10 AND min(own.move) < max(own.move) AND min(other.move) < max(other.move)
)"""

RESAMPLE_BARS = f"""
WITH {CLEAN_BARS_CTE}
SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), time) AS bucket_start,
    {OHLCV_AGGREGATES}, count(*) AS n_bars
FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM clean) GROUP BY ALL
"""

FILL_MISSING_MINUTES = f"""
WITH {CLEAN_BARS_CTE},
whole AS (
    SELECT *, lead(time) OVER ({_DAY_WINDOW}) AS next_time FROM clean
    WHERE time = date_trunc('minute', time)
)
SELECT symbol, time, open, high, low, close, volume, false AS filled FROM whole
UNION ALL
SELECT symbol, time + to_minutes(step), close, close, close, close, 0, true
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM whole)
WHERE time + to_minutes(step) < next_time
"""

PRICE_AS_OF_REQUEST = f"""
WITH {CLEAN_BARS_CTE}
SELECT request_id, request.symbol, requested_at, time AS bar_time, close,
    (epoch_us(requested_at) - epoch_us(time)) // 1000000 AS age_seconds
FROM bar_requests AS request
ASOF LEFT JOIN clean ON request.symbol = clean.symbol AND requested_at >= time
"""

DAILY_PRICE_CHANGES = f"""
WITH {CLEAN_BARS_CTE}
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close,
    close / prev_close - 1 AS day_return, open / prev_close - 1 AS opening_gap
FROM (SELECT symbol, bar_date, {OHLCV_AGGREGATES} FROM clean GROUP BY ALL)
"""

TOP_DAILY_MOVERS = f"""
WITH {CLEAN_BARS_CTE},
days AS (
    SELECT symbol, bar_date, arg_min(open, time) AS day_open, arg_max(close, time) AS day_close,
        round(day_close * 10000) / round(day_open * 10000) - 1 AS move
    FROM clean GROUP BY symbol, bar_date
)
SELECT bar_date, if(move > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY bar_date, move > 0 ORDER BY abs(move) DESC, symbol))::INTEGER
        AS place,
    symbol, day_open, day_close, move
FROM days WHERE move != 0 QUALIFY place <= 10
"""

MARKET_BREADTH = f"""
WITH {_NUMBERED_BARS_CTE},
times AS (
    SELECT time, count(*) AS n_symbols, count(*) FILTER (change > 0) AS n_up,
        count(*) FILTER (change < 0) AS n_down, count(*) FILTER (change = 0) AS n_flat
    FROM numbered GROUP BY time
)
SELECT *, (sum(n_up - n_down) OVER (ORDER BY time))::BIGINT AS running_net FROM times
"""

INTRADAY_VOLUME_PROFILE = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, strftime(time_bucket(INTERVAL 30 MINUTE, time), '%H:%M') AS slot,
    count(DISTINCT bar_date) AS n_days, sum(volume)::BIGINT AS total_volume,
    median(volume)::DOUBLE AS median_volume,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY symbol), 0) AS volume_share
FROM clean GROUP BY symbol, slot
"""

DAILY_REALIZED_VOLATILITY = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, bar_date, count(move) AS n_returns, sqrt(sum(move * move)) AS realized_volatility,
    max(abs(move)) AS largest_move
FROM (SELECT *, ln(close / lag(close) OVER ({_DAY_WINDOW})) AS move FROM clean) GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
WITH {CLEAN_BARS_CTE},
falls AS (
    SELECT symbol, time, max(close) OVER ({_SYMBOL_WINDOW}) AS peak,
        1 - round(close * 10000) / round(peak * 10000) AS drawdown
    FROM clean
),
worst AS (
    SELECT * FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, time) = 1
)
SELECT symbol, coalesce(drawdown, 0) AS max_drawdown, peak AS peak_close,
    min(clean.time) FILTER (close = peak) AS peak_time, worst.time AS trough_time,
    min(clean.time) FILTER (close >= peak AND clean.time > worst.time) AS recovery_time
FROM clean LEFT JOIN worst USING (symbol) GROUP BY symbol, drawdown, peak, worst.time
"""

RUNNING_VWAP = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, time, (sum(volume) OVER ({_DAY_WINDOW}))::BIGINT AS running_volume,
    sum((high + low + close) / 3 * volume) OVER ({_DAY_WINDOW}) / nullif(running_volume, 0) AS vwap
FROM clean
"""

MOVING_AVERAGE_BANDS = f"""
WITH {_NUMBERED_BARS_CTE}
SELECT symbol, time, close, CASE WHEN n >= 20 THEN avg(close) OVER recent END AS moving_average,
    moving_average + 2 * stddev_pop(close) OVER recent AS upper_band,
    moving_average - 2 * stddev_pop(close) OVER recent AS lower_band
FROM numbered WINDOW recent AS ({_SYMBOL_WINDOW} ROWS 19 PRECEDING)
"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {_NUMBERED_BARS_CTE},
steps (symbol, n, time, fast, slow, signal) AS (
    SELECT symbol, n, time, close, close, 0::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.n, bar.time, fast + 2 / 13 * (close - fast) AS new_fast,
        slow + 2 / 27 * (close - slow) AS new_slow,
        signal + 2 / 10 * (new_fast - new_slow - signal)
    FROM steps JOIN numbered AS bar ON bar.symbol = steps.symbol AND bar.n = steps.n + 1
)
SELECT symbol, time, fast AS ema_12, slow AS ema_26,
    if(abs(fast - slow) < 1e-9, 0, fast - slow) AS macd,
    if(abs(signal) < 1e-9, 0, signal) AS macd_signal
FROM steps
"""

RELATIVE_STRENGTH_INDEX = f"""
WITH RECURSIVE {_NUMBERED_BARS_CTE},
steps (symbol, n, gain, loss) AS (
    SELECT symbol, 15::BIGINT, avg(greatest(change, 0)), avg(greatest(-change, 0))
    FROM numbered WHERE n BETWEEN 2 AND 15 GROUP BY symbol
    UNION ALL
    SELECT bar.symbol, bar.n, (13 * gain + greatest(change, 0)) / 14,
        (13 * loss + greatest(-change, 0)) / 14
    FROM steps JOIN numbered AS bar ON bar.symbol = steps.symbol AND bar.n = steps.n + 1
)
SELECT symbol, time, 100 * gain / nullif(gain + loss, 0) AS rsi
FROM numbered LEFT JOIN steps USING (symbol, n)
"""

SMOOTHED_CANDLES = f"""
WITH RECURSIVE {_NUMBERED_BARS_CTE},
steps (symbol, n, smooth_open, smooth_close) AS (
    SELECT symbol, n, (open + close) / 2, (open + high + low + close) / 4 FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.n, (smooth_open + smooth_close) / 2, (open + high + low + close) / 4
    FROM steps JOIN numbered AS bar ON bar.symbol = steps.symbol AND bar.n = steps.n + 1
)
SELECT symbol, time, smooth_open, greatest(high, smooth_open, smooth_close) AS smooth_high,
    least(low, smooth_open, smooth_close) AS smooth_low, smooth_close
FROM numbered JOIN steps USING (symbol, n)
"""

MOST_CORRELATED_PEERS = f"""
WITH {_CORRELATIONS_CTE}
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INTEGER
        AS place,
    peer, n_days, correlation
FROM pairs QUALIFY place <= 3
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS_CTE},
reached (symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM clean
    UNION
    SELECT reached.symbol, peer FROM reached JOIN pairs ON pairs.symbol = reached.other
    WHERE correlation >= 0.8
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""
