SELECT event_ref, source_system_name, symbol_code, tick_time, price, size, open_interest
FROM ${finite_trades}
WINDOW earlier AS (PARTITION BY source_system_name, symbol_code ORDER BY tick_time, arrival_id)
QUALIFY price IS DISTINCT FROM lag(price) OVER earlier OR size IS DISTINCT FROM lag(size) OVER earlier
     OR open_interest IS DISTINCT FROM lag(open_interest) OVER earlier
