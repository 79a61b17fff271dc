WITH rounds (round_no, clock) AS (
    VALUES (1, DATE '2025-02-28'), (2, DATE '2025-03-05'), (3, DATE '2025-03-07')
), received AS (
    SELECT *, (tick_time AT TIME ZONE 'UTC')::DATE AS tick_date,
           arrival_id IN (SELECT arrival_id FROM ${qualified_rows} WHERE table_name = 'ticks') AS qualifies
    FROM ticks JOIN rounds ON round_no = 3 OR ingestion_time AT TIME ZONE 'UTC' < clock
), marked AS (
    SELECT *, qualifies AND row_number() OVER (
        PARTITION BY round_no, qualifies, event_ref ORDER BY arrival_id) = 1 AS in_history
    FROM received
)
SELECT round_no, source_system_name, tick_date, count(*) AS lake_rows,
       count(*) FILTER (tick_date >= clock - 3) AS store_rows, count(*) FILTER (in_history) AS history_events,
       sum(if(in_history, trunc(size), 0))::BIGINT AS history_volume
FROM marked
GROUP BY 1, 2, 3
