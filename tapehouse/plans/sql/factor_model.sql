-- Each slope is that of a simple regression on what the other exposure leaves unexplained.
WITH exposures AS (
    SELECT source_system_name, bar_end_time, log_return, ln(tick_count) AS liquidity,
           (expiry_date - (bar_end_time AT TIME ZONE 'UTC')::DATE) / 365 AS maturity
    FROM ${futures_returns} JOIN ${upsert_symbol_reference} USING (source_system_name, symbol_code)
    WHERE expiry_date IS NOT NULL
), residuals AS (
    SELECT *, count(*) OVER bar >= 5 AND min(maturity) OVER bar < max(maturity) OVER bar
              AND min(liquidity) OVER bar < max(liquidity) OVER bar
              AND abs(corr(maturity, liquidity) OVER bar) <= 0.999 AS determined,
           if(determined, maturity - liquidity * regr_slope(maturity, liquidity) OVER bar, NULL) AS own_maturity,
           if(determined, liquidity - maturity * regr_slope(liquidity, maturity) OVER bar, NULL) AS own_liquidity
    FROM exposures WINDOW bar AS (PARTITION BY source_system_name, bar_end_time)
)
SELECT source_system_name, bar_end_time, count(*) AS return_count,
       avg(log_return) - regr_slope(log_return, own_maturity) * avg(maturity)
                       - regr_slope(log_return, own_liquidity) * avg(liquidity) AS level_factor,
       regr_slope(log_return, own_maturity) AS maturity_factor,
       regr_slope(log_return, own_liquidity) AS liquidity_factor
FROM residuals GROUP BY ALL
