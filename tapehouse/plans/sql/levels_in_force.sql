WITH spans AS (
    SELECT *, lead(l2_time, 1, TIMESTAMPTZ 'infinity') OVER (
        PARTITION BY source_system_name, symbol_code, side, level ORDER BY l2_time, arrival_id) AS replaced_at
    FROM ${usable_levels}
), moments AS (
    SELECT source_system_name, symbol_code, l2_time AS moment, list(side) AS changed_sides FROM spans GROUP BY ALL
)
SELECT source_system_name, symbol_code, moment AS l2_time, side, level, price, size,
       list_contains(changed_sides, side) AS side_changed
FROM moments JOIN spans USING (source_system_name, symbol_code)
WHERE spans.l2_time <= moment AND moment < replaced_at
