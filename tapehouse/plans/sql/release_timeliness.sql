WITH fields AS (
    SELECT source_system_name, publisher_code, release_code, release_time, release_field, min(ingestion_time) AS seen
    FROM economic_data GROUP BY ALL
), issues AS (
    SELECT source_system_name, publisher_code, release_code, release_time,
           max(epoch_us(seen) - epoch_us(release_time)) / 1e6 AS delay
    FROM fields GROUP BY ALL
)
SELECT source_system_name, publisher_code, strftime(release_time AT TIME ZONE 'UTC', '%Y-%m') AS release_month,
       count(*) AS issue_count, count(*) FILTER (delay <= 3600) AS on_time, avg((delay <= 3600)::INT) AS on_time_share,
       max(delay) AS worst_delay_seconds
FROM issues GROUP BY ALL
