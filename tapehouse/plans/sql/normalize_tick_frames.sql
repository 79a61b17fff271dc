WITH quotes AS (
    SELECT * REPLACE (try_cast(price AS DOUBLE) AS price, try_cast(size AS DOUBLE) AS size,
                      try_cast(trunc(try_cast(millis AS DOUBLE)) AS BIGINT) AS millis)
    FROM ${assessed_quotes} WHERE reason IS NULL
)
SELECT frame_id, source_system_name, component_instance_name, received_at AS ingestion_time, 'CME' AS exchange_code,
       symbol_code, 'futures' AS symbol_type, price, '1_USdollar' AS price_unit, size, '1_contract' AS size_unit,
       epoch_ms(millis) AT TIME ZONE 'UTC' AS tick_time,
       sha256(concat_ws(chr(1), source_system_name, exchange_code, symbol_code, symbol_type, millis,
                        price, price_unit, size, size_unit)) AS event_ref,
       trunc(try_cast(thousands AS DOUBLE))::BIGINT AS open_interest, '1000_contract' AS open_interest_unit
FROM quotes
