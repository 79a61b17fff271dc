SELECT source_system_name, (ingestion_time AT TIME ZONE 'UTC')::DATE AS ingestion_date, field, count(*) AS row_count,
       count(*) FILTER (term IS NULL OR translate(trim(term, ' '), 'MISNG', 'misng') IN ('', 'missing'))
           AS missing_rows,
       missing_rows / row_count AS missing_share, missing_share > 0.02 AS breach
FROM (SELECT DISTINCT * FROM ticks)
UNPIVOT INCLUDE NULLS (term FOR field IN (exchange_code, symbol_type, price_unit, size_unit, open_interest_unit))
GROUP BY 1, 2, 3
