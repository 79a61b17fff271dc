SELECT * EXCLUDE (duration_seconds, finer_bars) FROM ${bars_by_duration} WHERE duration_seconds = 1
