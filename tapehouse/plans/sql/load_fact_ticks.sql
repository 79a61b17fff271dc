SELECT event_ref, strftime(tick_time AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_key, instrument_key, source_system_key,
       source_system_name, symbol_code, tick_time, price, size, open_interest
FROM ${load_silver_ticks} JOIN ${instrument_keys} USING (source_system_name, symbol_code)
