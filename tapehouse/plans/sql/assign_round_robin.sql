SELECT symbol_code, row_number() OVER (ORDER BY min(expiry_date) NULLS LAST, symbol_code) - 1 AS symbol_index,
       'pod-' || symbol_index % 5 AS worker, (symbol_index % 3)::INT AS partition_no
FROM derivative_symbols GROUP BY symbol_code
