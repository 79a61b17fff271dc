WITH orphans AS (
    SELECT 'book_levels' AS child_table, 'ticks' AS parent_table, source_system_name, '' AS publisher_code,
           symbol_code AS identifier, arrival_id
    FROM book_levels ANTI JOIN ticks USING (source_system_name, symbol_code)
    UNION
    SELECT 'ticks', 'derivative_symbols', source_system_name, '', symbol_code, arrival_id
    FROM ticks ANTI JOIN derivative_symbols USING (source_system_name, symbol_code)
    UNION
    SELECT 'indicators', 'ticks', source_system_name, '', symbol_code, arrival_id
    FROM indicators ANTI JOIN ticks USING (source_system_name, symbol_code)
    WHERE indicator_scope NOT IN ('release', 'numeric_economic_data')
    UNION
    SELECT 'economic_data', 'economic_releases', source_system_name, publisher_code, release_code, arrival_id
    FROM economic_data ANTI JOIN economic_releases USING (source_system_name, publisher_code, release_code)
)
SELECT * EXCLUDE (arrival_id), count(*) AS orphan_rows, min(arrival_id) AS first_arrival_id FROM orphans GROUP BY ALL
