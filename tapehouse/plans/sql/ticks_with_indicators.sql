SELECT t.*, i.arrival_id AS indicator_arrival_id, i.ingestion_time AS indicator_ingestion_time,
       'derivatives_tick_market_data' AS indicator_scope, indicator_name, indicator_value, indicator_value_unit
FROM ${first_ticks} AS t
JOIN (SELECT DISTINCT * FROM indicators) AS i
    ON i.category_schema_ref = t.event_ref AND i.source_system_name = t.source_system_name
   AND i.symbol_code = t.symbol_code AND i.market_event_time = t.tick_time
WHERE i.indicator_scope IN ('tick', 'derivatives_tick_market_data')
