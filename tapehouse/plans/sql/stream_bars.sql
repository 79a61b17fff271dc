SELECT * EXCLUDE (finer_bars) FROM ${bars_by_duration}
