SELECT bar.*, ln(bar.close / earlier.close) AS log_return
FROM ${futures_closes} AS bar JOIN ${futures_closes} AS earlier USING (source_system_name, symbol_code)
WHERE bar.bar_end_time = earlier.bar_end_time + INTERVAL 5 MINUTES
