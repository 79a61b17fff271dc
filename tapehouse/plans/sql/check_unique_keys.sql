WITH uses AS (
    SELECT 'ticks' AS table_name, source_system_name, symbol_code AS identifier,
           count(*) AS row_count, count(DISTINCT event_ref) AS variants
    FROM ticks GROUP BY 2, 3, tick_time
    UNION ALL
    SELECT 'book_levels', source_system_name, symbol_code, count(*), count(DISTINCT event_ref)
    FROM book_levels GROUP BY 2, 3, side, level, l2_time
    UNION ALL
    SELECT 'indicators', source_system_name, symbol_code, count(*), count(DISTINCT indicator_value)
    FROM indicators GROUP BY 2, 3, market_event_time, indicator_scope, indicator_name
    UNION ALL
    SELECT 'economic_data', source_system_name, release_code, count(*), count(DISTINCT event_ref)
    FROM economic_data GROUP BY 2, 3, release_time, release_field
)
SELECT table_name, source_system_name, identifier, sum(uses.row_count)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (uses.row_count > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
       max(uses.row_count) AS max_rows_per_key
FROM uses GROUP BY ALL
