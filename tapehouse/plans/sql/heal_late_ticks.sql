SELECT source_system_name, symbol_code, time_bucket(INTERVAL 1 MINUTE, tick_time) + INTERVAL 1 MINUTE AS bar_end_time,
       first(price ORDER BY tick_time, arrival_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY tick_time, arrival_id) AS close, sum(trunc(size))::BIGINT AS volume,
       count(*) FILTER (late) AS late_ticks, (sum(trunc(size)) FILTER (NOT late))::BIGINT AS volume_before,
       last(price ORDER BY tick_time, arrival_id) FILTER (NOT late) AS close_before
FROM (SELECT *, ingestion_time > tick_time + INTERVAL 4 SECONDS AS late FROM ${finite_trades})
GROUP BY ALL
