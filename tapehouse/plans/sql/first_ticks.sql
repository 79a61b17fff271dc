SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY arrival_id) = 1
