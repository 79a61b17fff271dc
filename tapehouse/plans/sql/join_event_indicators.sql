WITH events AS (
    SELECT 'ticks' AS base_table, event_ref, arrival_id AS base_arrival_id, source_system_name AS base_source,
           symbol_code AS base_identifier, tick_time AS base_time, price AS base_value FROM ticks
    UNION ALL
    SELECT 'book_levels', event_ref, arrival_id, source_system_name, symbol_code, l2_time, price FROM book_levels
    UNION ALL
    SELECT 'economic_data', event_ref, arrival_id, source_system_name, release_code, release_time, release_field_value
    FROM economic_data
), bases AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY base_table, event_ref ORDER BY base_arrival_id) = 1
), scoped AS (
    SELECT DISTINCT *, category_schema_ref AS event_ref,
           CASE WHEN indicator_scope IN ('tick', 'derivatives_tick_market_data') THEN 'ticks'
                WHEN indicator_scope IN ('l2', 'derivatives_l2_market_data') THEN 'book_levels'
                WHEN indicator_scope IN ('release', 'numeric_economic_data') THEN 'economic_data' END AS base_table
    FROM indicators
)
SELECT arrival_id, category_schema_ref, indicator_name, indicator_value,
       base_table, base_arrival_id, base_identifier, base_time, base_value,
       base_source = source_system_name AND base_identifier = symbol_code AND base_time = market_event_time AS agrees
FROM scoped LEFT JOIN bases USING (base_table, event_ref)
