SELECT 'buffer_records' AS origin, topic AS folder, (appended_at AT TIME ZONE 'UTC')::DATE AS archive_date,
       count(*) AS row_count, count(DISTINCT record_id) AS id_count, min(record_id) AS first_id,
       max(record_id) AS last_id, coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM buffer_records GROUP BY ALL
UNION ALL
SELECT 'ticks', source_system_name, (ingestion_time AT TIME ZONE 'UTC')::DATE,
       count(*), count(DISTINCT arrival_id), min(arrival_id), max(arrival_id), NULL
FROM ticks GROUP BY ALL
