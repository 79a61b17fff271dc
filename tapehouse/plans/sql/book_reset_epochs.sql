SELECT event_id, symbol_code, leg, feed_state, feed_status, outcome,
       count(*) FILTER (outcome = 'reset') OVER (PARTITION BY symbol_code, leg ORDER BY event_id) AS epoch
FROM ${gated_events}
