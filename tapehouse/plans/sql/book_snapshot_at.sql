SELECT source_system_name, symbol_code, side, level, price, size, l2_time
FROM ${usable_levels} WHERE l2_time <= TIMESTAMPTZ '2025-03-03 15:30:00+00'
QUALIFY row_number() OVER (
    PARTITION BY source_system_name, symbol_code, side, level ORDER BY l2_time DESC, arrival_id DESC) = 1
