SELECT source_system_name, symbol_code, time_bucket(INTERVAL 5 MINUTES, tick_time) + INTERVAL 5 MINUTES AS bar_end_time,
       last(price ORDER BY tick_time, arrival_id) AS close, count(*) AS tick_count
FROM ${first_ticks} WHERE symbol_type = 'futures' AND isfinite(price) AND price > 0 GROUP BY ALL
