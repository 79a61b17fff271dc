SELECT DISTINCT * EXCLUDE (ingestion_time_realtime_store) FROM ticks
WHERE source_system_name = 'broker_web_stream' AND symbol_code = 'QZOH25'
  AND tick_time BETWEEN TIMESTAMPTZ '2025-02-27 15:00:00+00' AND TIMESTAMPTZ '2025-03-03 15:30:00+00'
