SELECT source_system_name, symbol_code, side, level::BIGINT AS level, max_level::BIGINT AS max_level, ingestion_time,
       l2_time, price, price_unit, trunc(size)::BIGINT AS size, size_unit, open_interest, open_interest_unit
FROM ${usable_levels}
QUALIFY row_number() OVER (
    PARTITION BY source_system_name, symbol_code, side, level ORDER BY l2_time DESC, arrival_id DESC) = 1
