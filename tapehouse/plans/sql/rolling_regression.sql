WITH trades AS (
    SELECT *, row_number() OVER (PARTITION BY source_system_name, symbol_code ORDER BY tick_time, arrival_id) AS place
    FROM ${finite_trades}
), members AS (
    SELECT event_ref, window_ticks, source_system_name, symbol_code, tick_time,
           place - unnest(range(window_ticks)) AS place
    FROM (SELECT *, unnest([10, 30, 100]) AS window_ticks FROM trades) AS windows WHERE windows.place >= window_ticks
), points AS (
    SELECT m.* EXCLUDE (place), (epoch_us(t.tick_time) - epoch_us(m.tick_time)) / 1e6 AS x, t.price AS y
    FROM members AS m JOIN trades AS t USING (source_system_name, symbol_code, place)
)
SELECT * EXCLUDE (x, y), if(min(x) < 0, regr_slope(y, x), NULL) AS slope,
       if(min(x) < 0, regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < 0 AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r2
FROM points GROUP BY ALL
