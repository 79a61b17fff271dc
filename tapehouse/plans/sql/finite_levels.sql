SELECT * FROM book_levels
QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY arrival_id) = 1 AND isfinite(price) AND isfinite(size)
