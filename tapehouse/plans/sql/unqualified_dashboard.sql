SELECT table_name, source_system_name, (ingestion_time AT TIME ZONE 'UTC')::DATE AS ingestion_date, reason,
       count(*) FILTER (failed) AS failed_rows, count(*) AS checked_rows, avg(failed::INT) AS failed_share
FROM ${screened_rows} UNPIVOT (failed FOR reason IN (not_finite, unlisted, outside_domain, bad_level))
GROUP BY ALL HAVING failed_rows > 0
