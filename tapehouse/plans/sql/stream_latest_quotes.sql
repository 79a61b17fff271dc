WITH quotes AS (
    SELECT *, 'trade' AS side, 0 AS level, tick_time AS event_time FROM ${finite_trades}
    UNION ALL BY NAME
    SELECT *, l2_time AS event_time FROM ${usable_levels}
)
SELECT source_system_name, symbol_code, side, level, event_time, price, size, event_ref FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY source_system_name, symbol_code, side, level ORDER BY event_time DESC, arrival_id DESC) = 1
