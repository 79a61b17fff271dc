WITH closes AS (
    SELECT * FROM ${futures_closes} JOIN ${upsert_symbol_reference} USING (source_system_name, symbol_code)
)
SELECT source_system_name, underlying, a.symbol_code AS symbol_a, b.symbol_code AS symbol_b, bar_end_time,
       a.close AS close_a, b.close AS close_b, a.close - b.close AS spread, a.close / b.close AS ratio
FROM closes AS a JOIN closes AS b USING (source_system_name, underlying, bar_end_time)
WHERE a.symbol_code < b.symbol_code
