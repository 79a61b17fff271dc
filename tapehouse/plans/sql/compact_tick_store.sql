SELECT * EXCLUDE (ingestion_time_realtime_store), (tick_time AT TIME ZONE 'UTC')::DATE AS tick_date,
       count(*) OVER (PARTITION BY event_ref) AS copies
FROM ticks QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY arrival_id) = 1
