WITH assigned AS (SELECT * FROM ${assign_round_robin}),
loads AS (
    SELECT worker, count(symbol_code) AS symbols
    FROM (SELECT unnest(['pod-0', 'pod-1', 'pod-3', 'pod-4']) AS worker) LEFT JOIN assigned USING (worker) GROUP BY ALL
)
SELECT symbol_code, symbol_index, worker AS worker_before,
       if(worker = 'pod-2', (SELECT list(worker ORDER BY symbols, worker) FROM loads)[symbol_index // 5 % 4 + 1],
          worker) AS worker_after,
       worker = 'pod-2' AS moved
FROM assigned
