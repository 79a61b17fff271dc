SELECT 'buffer_records' AS table_name, (appended_at AT TIME ZONE 'UTC')::DATE AS data_date, count(*) AS rows_before,
       count(*) FILTER (appended_at >= TIMESTAMPTZ '2025-03-06 15:00:00+00') AS rows_kept
FROM buffer_records GROUP BY ALL
UNION ALL
SELECT 'ticks', (tick_time AT TIME ZONE 'UTC')::DATE, count(*),
       count(*) FILTER (tick_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00')
FROM ticks GROUP BY ALL
