SELECT t.event_ref, release_field, t.source_system_name, symbol_code, tick_time, price,
       e.release_code, release_time, release_field_value
FROM ${linked_trades} AS t
JOIN economic_data AS e
    ON e.source_system_name = release_source AND e.publisher_code = t.publisher_code AND e.release_code = t.release_code
WHERE isfinite(release_field_value) AND release_time <= tick_time AND e.ingestion_time <= tick_time
QUALIFY row_number() OVER (PARTITION BY t.event_ref, release_field ORDER BY release_time DESC, e.arrival_id DESC) = 1
