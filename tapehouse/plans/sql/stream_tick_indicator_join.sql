SELECT indicator_arrival_id, event_ref, source_system_name, symbol_code, tick_time, price, size,
       indicator_name, indicator_value, indicator_value_unit
FROM ${ticks_with_indicators}
WHERE abs(epoch_ms(ingestion_time) - epoch_ms(indicator_ingestion_time)) <= 3600000
