SELECT frame_id, source_system_name, component_instance_name, received_at,
       CASE WHEN route IS NULL THEN 'invalid' WHEN route IN ('smd', 'sbd', 'system') THEN route
            ELSE 'other' END AS kind,
       (received_at AT TIME ZONE 'UTC')::DATE AS archive_date, frame
FROM ${routed_frames}
