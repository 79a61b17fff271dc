WITH hops AS (
    SELECT source_system_name, (tick_time AT TIME ZONE 'UTC')::DATE AS tick_date,
           unnest(['connector', 'store', 'total']) AS hop,
           unnest([epoch_us(ingestion_time) - epoch_us(tick_time),
                   epoch_us(ingestion_time_realtime_store) - epoch_us(ingestion_time),
                   epoch_us(ingestion_time_realtime_store) - epoch_us(tick_time)]) / 1000 AS millis
    FROM (SELECT DISTINCT * FROM ticks)
)
SELECT source_system_name, tick_date, hop, count(*) AS row_count, quantile_cont(millis, 0.5) AS p50_ms,
       quantile_cont(millis, 0.95) AS p95_ms, quantile_cont(millis, 0.99) AS p99_ms, max(millis) AS max_ms,
       avg((millis <= 600)::INT) AS share_600ms, avg((millis <= 4000)::INT) AS share_4s
FROM hops WHERE millis IS NOT NULL GROUP BY ALL
