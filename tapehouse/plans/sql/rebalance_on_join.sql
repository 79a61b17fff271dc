WITH queued AS (
    SELECT symbol_code, symbol_index, 'pod-' || symbol_index % 4 AS worker_before,
           count(*) OVER (PARTITION BY symbol_index % 4) AS symbols,
           row_number() OVER (PARTITION BY symbol_index % 4 ORDER BY symbol_index DESC) AS lap
    FROM ${assign_round_robin}
), decided AS (
    SELECT *, row_number() OVER (ORDER BY lap, symbols DESC, worker_before) <= count(*) OVER () // 5 AS moved
    FROM queued
)
SELECT symbol_code, symbol_index, worker_before, if(moved, 'pod-4', worker_before) AS worker_after, moved FROM decided
