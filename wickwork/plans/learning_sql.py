"""DuckDB reference SQL for the market beta model, which has a closed-form solution."""

from wickwork.plans.common_sql import CLEAN_BARS_CTE

FIT_MARKET_BETA = f"""
WITH {CLEAN_BARS_CTE},
returns AS (
    SELECT bar.symbol, bar.time, bar.close / earlier.close - 1 AS own
    FROM clean AS bar JOIN clean AS earlier
        ON earlier.symbol = bar.symbol AND earlier.time = bar.time - INTERVAL 1 MINUTE
),
markets AS (SELECT time, median(own) AS market FROM returns GROUP BY time HAVING count(*) >= 5)
SELECT symbol, count(*) AS n_returns, regr_slope(own, market) AS beta,
    regr_intercept(own, market) AS alpha,
    CASE WHEN min(own) < max(own) THEN regr_r2(own, market) END AS r_squared
FROM returns JOIN markets USING (time)
GROUP BY symbol HAVING n_returns >= 30 AND min(market) < max(market)
"""
