SELECT *, strftime(tick_time AT TIME ZONE 'UTC', '%Y-%m') AS event_month
FROM ticks WHERE arrival_id IN (SELECT arrival_id FROM ${qualified_rows} WHERE table_name = 'ticks')
QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY arrival_id) = 1
