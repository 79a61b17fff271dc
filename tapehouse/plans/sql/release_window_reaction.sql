WITH issues AS (
    SELECT DISTINCT source_system_name AS release_source, publisher_code, release_code, release_time FROM economic_data
), near AS (
    SELECT *, tick_time < release_time AS early
    FROM issues JOIN ${linked_trades} USING (release_source, publisher_code, release_code)
    WHERE tick_time BETWEEN release_time - INTERVAL 15 MINUTES AND release_time + INTERVAL 15 MINUTES
)
SELECT release_source, publisher_code, release_code, release_time, source_system_name, symbol_code,
       count(*) FILTER (early) AS ticks_before, count(*) FILTER (NOT early) AS ticks_after,
       sum(if(early, size, 0)) AS volume_before, sum(if(early, 0, size)) AS volume_after,
       last(price ORDER BY tick_time, arrival_id) FILTER (early) AS price_before,
       last(price ORDER BY tick_time, arrival_id) FILTER (NOT early) AS price_after,
       price_after - price_before AS price_change
FROM near GROUP BY 1, 2, 3, 4, 5, 6
