WITH moves AS (
    SELECT * FROM ${futures_returns} JOIN ${upsert_symbol_reference} USING (source_system_name, symbol_code)
)
SELECT source_system_name, underlying, a.symbol_code AS symbol_a, b.symbol_code AS symbol_b, count(*) AS common_bars,
       if(count(*) >= 3 AND count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1,
          corr(a.log_return, b.log_return), NULL) AS correlation
FROM moves AS a JOIN moves AS b USING (source_system_name, underlying, bar_end_time)
WHERE a.symbol_code < b.symbol_code GROUP BY ALL
