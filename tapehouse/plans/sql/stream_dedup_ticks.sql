SELECT * EXCLUDE (ingestion_time_realtime_store) FROM ${first_ticks}
