SELECT event_ref, strftime(l2_time AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_key, instrument_key, source_system_key,
       source_system_name, symbol_code, l2_time, side, level, price, size, open_interest
FROM ${load_silver_book_levels} JOIN ${instrument_keys} USING (source_system_name, symbol_code)
