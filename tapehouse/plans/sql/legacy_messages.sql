WITH texts AS (
    SELECT DISTINCT record_id, topic, appended_at, try(decode(record_value)) AS message
    FROM buffer_records WHERE topic IN ('ticklast', 'l2-data')
), parsed AS (
    SELECT *, if(json_valid(message), message, NULL)::JSON AS body FROM texts
)
SELECT record_id, topic, body, body ->> 'source_system' AS source_system_name,
       coalesce(epoch_ms(try_cast(body ->> 'extraction_time' AS BIGINT)) AT TIME ZONE 'UTC',
                appended_at) AS ingestion_time,
       if((body ->> 'trading_symbol') NOT IN ('', '?'), body ->> 'trading_symbol',
          concat('req_', body ->> 'req_id')) AS symbol_code,
       try_cast(body ->> 'price' AS DOUBLE) AS price, coalesce(try_cast(body ->> 'size' AS DOUBLE), 0) AS size
FROM parsed
WHERE json_type(body, '$.source_system') = 'VARCHAR' AND json_type(body, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND regexp_full_match(coalesce(body ->> 'size', ''), '|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
