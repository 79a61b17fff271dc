WITH trades AS (
    SELECT *, (tick_time AT TIME ZONE 'UTC')::DATE AS tick_date
    FROM ${finite_trades} WHERE symbol_type = 'futures' AND price > 0 AND size > 0
), bars AS (
    SELECT DISTINCT source_system_name, tick_date,
           time_bucket(INTERVAL 5 MINUTES, tick_time) + INTERVAL 5 MINUTES AS bar_end_time
    FROM trades
), members AS (
    SELECT source_system_name, bar_end_time, symbol_code, sum(size) AS weight,
           last(price ORDER BY tick_time, arrival_id) / first(price ORDER BY tick_time, arrival_id) AS growth
    FROM bars JOIN trades USING (source_system_name, tick_date) WHERE tick_time < bar_end_time GROUP BY ALL
)
SELECT source_system_name, bar_end_time, count(*) AS member_count,
       100 * sum(weight * growth) / sum(weight) AS index_value
FROM members GROUP BY ALL
