WITH events AS (SELECT DISTINCT * FROM socket_events),
in_force AS (
    SELECT data.* REPLACE (if(control.event_id IS NULL, 'INVALID', control.feed_state) AS feed_state,
                           if(control.event_id IS NULL, 'DROPPED', control.feed_status) AS feed_status)
    FROM (SELECT * FROM events WHERE kind = 'data') AS data
    ASOF LEFT JOIN (SELECT * FROM events WHERE kind = 'control') AS control
        ON data.symbol_code = control.symbol_code AND data.leg = control.leg AND data.event_id > control.event_id
)
SELECT *, CASE WHEN feed_state = 'VALID' AND feed_status = 'ON' THEN 'passed'
               WHEN feed_state = 'VALID' AND feed_status = 'DROPPED' AND leg = 'depth' THEN 'reset'
               ELSE 'dropped' END AS outcome
FROM in_force
