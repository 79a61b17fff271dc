WITH windows AS (
    SELECT *, list(price) OVER (
        PARTITION BY source_system_name, symbol_code ORDER BY tick_time, arrival_id ROWS 29 PRECEDING) AS prices
    FROM ${finite_trades}
)
SELECT event_ref AS category_schema_ref,
       'bollinger_bands_30_2_' || unnest(['middle', 'upper', 'lower']) AS indicator_name,
       source_system_name, symbol_code, tick_time AS market_event_time,
       'derivatives_tick_market_data' AS indicator_scope,
       list_avg(prices) + unnest([0, 2, -2]) * list_stddev_pop(prices) AS indicator_value,
       price_unit AS indicator_value_unit
FROM windows WHERE len(prices) = 30
