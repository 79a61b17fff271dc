SELECT *, strftime(l2_time AT TIME ZONE 'UTC', '%Y-%m') AS event_month
FROM book_levels WHERE arrival_id IN (SELECT arrival_id FROM ${qualified_rows} WHERE table_name = 'book_levels')
QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY arrival_id) = 1
