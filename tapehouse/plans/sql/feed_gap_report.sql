SELECT source_system_name, symbol_code,
       lag(tick_time) OVER (PARTITION BY source_system_name, symbol_code ORDER BY tick_time) AS gap_start,
       tick_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       (gap_start AT TIME ZONE 'UTC')::DATE != (gap_end AT TIME ZONE 'UTC')::DATE AS overnight
FROM ticks QUALIFY gap_seconds > 60
