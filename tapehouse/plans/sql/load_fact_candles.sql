WITH spread AS (
    SELECT *, unnest([1, 60, 300, 600, 3600]) AS duration_seconds, unnest([1, 2, 3, 4, 5]) AS interval_key
    FROM ${load_silver_ticks} JOIN ${instrument_keys} USING (source_system_name, symbol_code)
), candles AS (
    SELECT instrument_key, source_system_key, interval_key, source_system_name, symbol_code, duration_seconds,
           time_bucket(to_seconds(duration_seconds), tick_time) + to_seconds(duration_seconds) AS candle_end_time,
           first(price ORDER BY tick_time, arrival_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY tick_time, arrival_id) AS close, sum(trunc(size))::BIGINT AS volume,
           last(open_interest ORDER BY tick_time, arrival_id) FILTER (open_interest IS NOT NULL) AS open_interest
    FROM spread GROUP BY ALL
)
SELECT strftime(candle_end_time AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_key, * FROM candles
