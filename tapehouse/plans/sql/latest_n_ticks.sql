SELECT row_number() OVER (ORDER BY tick_time DESC, arrival_id DESC)::INT AS recency, *
FROM (SELECT DISTINCT * EXCLUDE (ingestion_time_realtime_store) FROM ticks)
QUALIFY recency <= 10
