SELECT * FROM ${bars_by_duration} WHERE duration_seconds > 1
