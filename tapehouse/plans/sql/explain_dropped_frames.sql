SELECT frame_id, component_instance_name, received_at, conid, reason, frame
FROM ${assessed_quotes} WHERE reason IS NOT NULL
