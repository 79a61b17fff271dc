SELECT worker, count(DISTINCT symbol_code) AS symbol_count, count(DISTINCT arrival_id) AS tick_count,
       tick_count / nullif(sum(tick_count) OVER (), 0) AS tick_share,
       max(symbol_count) OVER () - min(symbol_count) OVER () AS symbol_spread,
       max(tick_count) OVER () - min(tick_count) OVER () AS tick_spread
FROM (SELECT 'pod-' || range AS worker FROM range(5))
LEFT JOIN ${assign_round_robin} USING (worker) LEFT JOIN ticks USING (symbol_code)
GROUP BY worker
