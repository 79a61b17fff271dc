SELECT source_system_name, symbol_code, duration_seconds,
       time_bucket(to_seconds(duration_seconds), tick_time) AS bar_start_time,
       bar_start_time + to_seconds(duration_seconds) AS bar_end_time,
       first(price ORDER BY tick_time, arrival_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY tick_time, arrival_id) AS close, sum(trunc(size))::BIGINT AS volume,
       last(open_interest ORDER BY tick_time, arrival_id) FILTER (open_interest IS NOT NULL) AS open_interest,
       last(open_interest_unit ORDER BY tick_time, arrival_id) FILTER (open_interest IS NOT NULL) AS open_interest_unit,
       count(DISTINCT floor(epoch(tick_time) / (duration_seconds / 60))) AS finer_bars
FROM (SELECT *, unnest([1, 60, 3600]) AS duration_seconds FROM ${finite_trades})
GROUP BY 1, 2, 3, 4
