WITH parents AS (
    SELECT * FROM ticks WHERE tick_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
), children AS (
    SELECT 'market_trades_latest' AS child_table, source_system_name, symbol_code, tick_time AS child_time
    FROM ${market_trades_latest}
    UNION ALL
    SELECT 'book_latest', source_system_name, symbol_code, l2_time FROM ${book_latest}
    UNION ALL
    SELECT CASE duration_seconds WHEN 1 THEN 'bars_1s' WHEN 60 THEN 'bars_1m' ELSE 'bars_1h' END,
           source_system_name, symbol_code, bar_end_time
    FROM ${bars_by_duration}
    UNION ALL
    SELECT 'tick_indicator_twin', source_system_name, symbol_code, tick_time FROM ${tick_indicator_twin}
), checked AS (
    SELECT *, if(
        child_table = 'tick_indicator_twin',
        (source_system_name, symbol_code, child_time) NOT IN (
            SELECT (source_system_name, symbol_code, tick_time) FROM parents),
        (source_system_name, symbol_code) NOT IN (SELECT (source_system_name, symbol_code) FROM parents)) AS orphaned
    FROM children
)
SELECT child_table, source_system_name, symbol_code, count(*) AS child_rows, count(*) FILTER (orphaned) AS orphan_rows,
       min(child_time) FILTER (orphaned) AS first_time, max(child_time) FILTER (orphaned) AS last_time
FROM checked
GROUP BY 1, 2, 3
HAVING orphan_rows > 0
