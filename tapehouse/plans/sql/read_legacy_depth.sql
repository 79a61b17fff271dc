SELECT record_id, source_system_name, ingestion_time, symbol_code, price, size,
       CASE body ->> 'side' WHEN '0' THEN 'ask' WHEN '1' THEN 'bid' END AS side,
       try_cast(body ->> 'position' AS INT) + 1 AS level, 12 AS max_level,
       if(try_cast(body ->> 'update_time' AS BIGINT) > 0,
          epoch_ms(try_cast(body ->> 'update_time' AS BIGINT)) AT TIME ZONE 'UTC', ingestion_time) AS l2_time,
       sha256(concat_ws(chr(1), source_system_name, '', symbol_code, 'futures', epoch_ms(l2_time), side, level,
                        max_level, price, '1_USdollar', size, '1_contract')) AS event_ref
FROM ${legacy_messages} WHERE topic = 'l2-data' AND side IS NOT NULL AND level BETWEEN 1 AND 12
