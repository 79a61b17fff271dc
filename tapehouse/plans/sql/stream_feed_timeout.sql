WITH beats AS (
    SELECT DISTINCT source_system_name, component_instance_name,
           epoch_ms(try_cast(body ->> 'hb' AS BIGINT)) AT TIME ZONE 'UTC' AS last_heartbeat
    FROM ${routed_frames} WHERE route = 'system' AND regexp_full_match(body ->> 'hb', '[+-]?[0-9]+')
)
SELECT *, last_heartbeat + INTERVAL 60 SECONDS AS alert_time,
       lead(last_heartbeat) OVER (
           PARTITION BY source_system_name, component_instance_name ORDER BY last_heartbeat) AS resumed_at
FROM beats
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM raw_frames)) > alert_time
