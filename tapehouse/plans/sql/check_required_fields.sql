WITH judged AS (
    SELECT *, if(column_name IN ('price', 'size', 'indicator_value', 'release_field_value'),
                 NOT isfinite(try_cast(cell AS DOUBLE)), trim(cell, ' ') = '') AS unusable
    FROM ${category_cells}
    WHERE column_name NOT IN ('arrival_id', 'ingestion_time_realtime_store', 'open_interest', 'open_interest_unit')
      AND NOT (table_name = 'book_levels' AND column_name IN ('exchange_code', 'symbol_type'))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (unusable) AS violations,
       min(row_id) FILTER (unusable) AS first_arrival_id
FROM judged GROUP BY ALL
