SELECT source_system_name, symbol_code, * EXCLUDE (source_system_name, symbol_code)
FROM derivative_symbols
QUALIFY row_number() OVER (
    PARTITION BY source_system_name, symbol_code ORDER BY ingestion_time DESC, arrival_id DESC) = 1
