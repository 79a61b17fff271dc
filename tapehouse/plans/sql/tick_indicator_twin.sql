SELECT * EXCLUDE (arrival_id, ingestion_time_realtime_store, indicator_arrival_id, indicator_ingestion_time)
FROM ${ticks_with_indicators}
QUALIFY row_number() OVER (PARTITION BY event_ref, indicator_name ORDER BY indicator_arrival_id DESC) = 1
