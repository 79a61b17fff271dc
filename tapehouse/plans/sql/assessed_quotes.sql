WITH carried AS (
    SELECT *,
           last_value(body ->> '$."31"' IGNORE NULLS) OVER earlier AS price,
           last_value(body ->> '$."7059"' IGNORE NULLS) OVER earlier AS size,
           last_value(body ->> '$._updated' IGNORE NULLS) OVER earlier AS millis,
           last_value(body ->> '$."55"' IGNORE NULLS) OVER earlier AS root,
           last_value(body ->> '$."6509"' IGNORE NULLS) OVER earlier AS data_type,
           split_part(last_value(body ->> '$."7697"' IGNORE NULLS) OVER earlier, 'K', 1) AS thousands,
           count(body ->> '$."7697"') OVER earlier > 0 AS has_interest
    FROM ${routed_frames} WHERE route IS NULL OR route = 'smd'
    WINDOW earlier AS (PARTITION BY source_system_name, conid ORDER BY frame_id)
)
SELECT *,
       CASE WHEN route IS NULL THEN 'unreadable'
            WHEN conid IS NULL THEN 'no_conid'
            WHEN symbol_code IS NULL THEN 'unlisted'
            WHEN list_count([price, size, millis, root, data_type]) < 5 THEN 'incomplete'
            WHEN NOT list_bool_and([regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                    FOR number IN [price, size, millis, if(has_interest, thousands, '0')]])
            THEN 'bad_number' END AS reason
FROM carried LEFT JOIN ${symbols_by_conid} USING (conid)
