"""DuckDB reference SQL for the dashboard queries."""

from wickwork.plans.common_sql import CANDLE_AGGREGATES, each, to_decimal_price
from wickwork.plans.settings import FEATURED_SYMBOL, LAST_SEEN_COMMIT
from wickwork.schemas import PRICE_COLUMNS

CANDLES_ONE_SYMBOL = f"""
SELECT time, {CANDLE_AGGREGATES} FROM served_bars WHERE symbol = '{FEATURED_SYMBOL}' GROUP BY time
"""

CANDLES_OTHER_SYMBOLS = f"""
SELECT time, {CANDLE_AGGREGATES} FROM served_bars WHERE symbol != '{FEATURED_SYMBOL}' GROUP BY time
"""

CANDLES_BY_SYMBOL = (
    f"SELECT symbol, time, {CANDLE_AGGREGATES} FROM served_bars GROUP BY symbol, time"
)

CANDLES_RESTATED_SINCE = f"""
SELECT symbol, time, {CANDLE_AGGREGATES}, count(*) FILTER (commit_time > '{LAST_SEEN_COMMIT}') AS n_new
FROM served_bars GROUP BY symbol, time HAVING n_new > 0
"""

PRICE_MEASURES_BY_SYMBOL = f"""
SELECT symbol, time::DATE AS bar_date, count(*) AS n_bars, {each("avg({0}) AS avg_{0}", PRICE_COLUMNS)},
    {each("sum(" + to_decimal_price("{0}") + ")::DOUBLE AS sum_{0}", PRICE_COLUMNS)},
    (sum({to_decimal_price("close")}) - sum({to_decimal_price("open")}))::DOUBLE AS open_close_spread,
    (sum({to_decimal_price("high")}) - sum({to_decimal_price("low")}))::DOUBLE AS high_low_spread
FROM served_bars GROUP BY symbol, bar_date
"""

SYMBOL_FILTER_MEMBERS = f"""
SELECT symbol, count(*) AS n_rows, coalesce(symbol != '{FEATURED_SYMBOL}', false) AS selected
FROM served_bars GROUP BY symbol
"""
