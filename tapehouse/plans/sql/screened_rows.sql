WITH checked AS (
    SELECT DISTINCT 'ticks' AS table_name, arrival_id, source_system_name, ingestion_time,
           NOT (isfinite(price) AND isfinite(size)) AS not_finite,
           (source_system_name, symbol_code) NOT IN (
               SELECT (source_system_name, symbol_code) FROM derivative_symbols) AS unlisted,
           false AS bad_level
    FROM ticks
    UNION ALL
    SELECT DISTINCT 'book_levels', arrival_id, source_system_name, ingestion_time,
           NOT (isfinite(price) AND isfinite(size)),
           (source_system_name, symbol_code) NOT IN (SELECT (source_system_name, symbol_code) FROM derivative_symbols),
           level NOT BETWEEN 1 AND max_level
    FROM book_levels
    UNION ALL
    SELECT DISTINCT 'economic_data', arrival_id, source_system_name, ingestion_time, NOT isfinite(release_field_value),
           (source_system_name, publisher_code, release_code) NOT IN (
               SELECT (source_system_name, publisher_code, release_code) FROM economic_releases),
           false
    FROM economic_data
)
SELECT *, (table_name, arrival_id) IN (SELECT (table_name, row_id) FROM ${cells_outside_domain}) AS outside_domain
FROM checked
