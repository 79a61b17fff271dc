-- Every non-null value of the four category tables, as text.
WITH cells AS (
    SELECT DISTINCT 'ticks' AS table_name, arrival_id AS row_id, ingestion_time AS seen_at, COLUMNS(*)::VARCHAR
    FROM ticks
    UNION ALL BY NAME
    SELECT DISTINCT 'book_levels' AS table_name, arrival_id AS row_id, ingestion_time AS seen_at, COLUMNS(*)::VARCHAR
    FROM book_levels
    UNION ALL BY NAME
    SELECT DISTINCT 'indicators' AS table_name, arrival_id AS row_id, ingestion_time AS seen_at, COLUMNS(*)::VARCHAR
    FROM indicators
    UNION ALL BY NAME
    SELECT DISTINCT 'economic_data' AS table_name, arrival_id AS row_id, ingestion_time AS seen_at, COLUMNS(*)::VARCHAR
    FROM economic_data
)
SELECT * FROM cells UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id, seen_at))))
