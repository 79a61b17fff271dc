SELECT table_name, column_name, cell AS bad_value, count(*) AS row_count,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM ${cells_outside_domain} GROUP BY ALL
