WITH records AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 1 MINUTE, appended_at) AS minute_start,
           time_bucket(INTERVAL 1 SECOND, appended_at) AS second_start
    FROM buffer_records
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY topic, second_start) AS in_second,
           count(*) OVER (PARTITION BY topic, minute_start, partition_no) AS in_partition
    FROM records
)
SELECT topic, minute_start, count(*) AS record_count,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes, count(*) / 60 AS records_per_second,
       first(second_start ORDER BY in_second DESC, second_start) AS peak_second, max(in_second) AS peak_records,
       max(in_partition) / count(*) AS busiest_partition_share
FROM counted GROUP BY ALL
