SELECT source_system_name, symbol_code, ingestion_time, tick_time, price, price_unit,
       trunc(size)::BIGINT AS size, size_unit
FROM ${finite_trades}
QUALIFY row_number() OVER (PARTITION BY source_system_name, symbol_code ORDER BY tick_time DESC, arrival_id DESC) = 1
