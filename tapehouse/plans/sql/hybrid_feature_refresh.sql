WITH bars AS (
    SELECT source_system_name, symbol_code,
           time_bucket(INTERVAL 5 MINUTES, tick_time) + INTERVAL 5 MINUTES AS bar_end_time,
           last(price ORDER BY tick_time, arrival_id) AS close, sum(size) AS volume, sum(price * size) AS turnover
    FROM ${finite_trades} WHERE price > 0 AND size > 0 GROUP BY ALL
)
SELECT * EXCLUDE (turnover), sum(turnover) OVER earlier / sum(volume) OVER earlier AS running_vwap,
       avg(close) OVER (earlier ROWS 29 PRECEDING) AS mean_close_30
FROM bars WINDOW earlier AS (PARTITION BY source_system_name, symbol_code ORDER BY bar_end_time)
