SELECT date_key, instrument_key, symbol_code, candle_end_time, open, high, low, close, volume, open_interest,
       '5_minute' AS interval_label
FROM ${load_fact_candles} WHERE source_system_name = 'broker_web_stream' AND duration_seconds = 300
