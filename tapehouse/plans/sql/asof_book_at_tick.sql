WITH tops AS (
    SELECT * FROM ${finite_levels} WHERE level = 1
    QUALIFY row_number() OVER (PARTITION BY source_system_name, symbol_code, side, l2_time ORDER BY arrival_id DESC) = 1
)
SELECT t.event_ref, t.source_system_name, t.symbol_code, t.tick_time, t.price, t.size,
       b.price AS bid_price, b.size AS bid_size, b.l2_time AS bid_time,
       a.price AS ask_price, a.size AS ask_size, a.l2_time AS ask_time
FROM ${finite_trades} AS t
ASOF LEFT JOIN (SELECT * FROM tops WHERE side = 'bid') AS b
    ON t.source_system_name = b.source_system_name AND t.symbol_code = b.symbol_code AND t.tick_time >= b.l2_time
ASOF LEFT JOIN (SELECT * FROM tops WHERE side = 'ask') AS a
    ON t.source_system_name = a.source_system_name AND t.symbol_code = a.symbol_code AND t.tick_time >= a.l2_time
