WITH arrivals AS (
    SELECT *, epoch_ms(max(tick_time) OVER (PARTITION BY source_system_name, symbol_code ORDER BY arrival_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              - epoch_ms(tick_time) AS lateness
    FROM ${first_ticks}
), batches AS (
    SELECT source_system_name, symbol_code, floor(epoch(ingestion_time)) AS batch, count(*) AS size,
           count(*) FILTER (lateness > 0) AS late, max(lateness) AS worst,
           min(tick_time) <= lag(max(tick_time)) OVER (
               PARTITION BY source_system_name, symbol_code ORDER BY batch) AS overlapping
    FROM arrivals GROUP BY 1, 2, 3
)
SELECT source_system_name, symbol_code, sum(size)::BIGINT AS tick_count, sum(late)::BIGINT AS late_ticks,
       greatest(max(worst), 0)::DOUBLE AS max_lateness_ms, count(*) AS batch_count,
       count(*) FILTER (overlapping) AS overlapping_batches
FROM batches GROUP BY ALL
