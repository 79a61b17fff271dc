SELECT record_id, source_system_name, ingestion_time, coalesce(body ->> 'exchange', '') AS exchange_code,
       symbol_code, price, size,
       coalesce(to_timestamp(try_cast(body ->> 'ib_time' AS BIGINT)), ingestion_time) AS tick_time,
       coalesce((body ->> '$.attrib.past_limit') = 'true', false) AS past_limit,
       coalesce((body ->> '$.attrib.last_was_above_tick') = 'true', false) AS last_was_above_tick,
       body ->> 'special_conditions' AS special_conditions,
       sha256(concat_ws(chr(1), source_system_name, exchange_code, symbol_code, 'futures', epoch_ms(tick_time),
                        price, '1_USdollar', size, '1_contract')) AS event_ref
FROM ${legacy_messages} WHERE topic = 'ticklast'
