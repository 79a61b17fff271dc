WITH numbers AS (
    SELECT DISTINCT number::VARCHAR AS printed, number, ltrim(printed, '-') AS unsigned,
           trim(replace(split_part(unsigned, 'e', 1), '.', ''), '0') AS digits
    FROM (SELECT unnest([price, size]) AS number FROM ticks UNION ALL SELECT unnest([price, size]) FROM book_levels
          UNION ALL SELECT release_field_value FROM economic_data)
), java AS (
    SELECT printed,
           CASE WHEN isnan(number) THEN 'NaN' WHEN isinf(number) THEN replace(printed, 'inf', 'Infinity')
                WHEN number = 0 OR (abs(number) >= 1e-3 AND abs(number) < 1e7) THEN printed
                ELSE concat(if(number < 0, '-', ''), digits[1], '.', if(length(digits) > 1, digits[2:], '0'), 'E',
                            split_part(printf('%.17e', number), 'e', 2)::INT) END AS notation
    FROM numbers
), hashed AS (
    SELECT 'ticks' AS table_name, arrival_id, event_ref,
           sha256(concat_ws(chr(1), source_system_name, exchange_code, symbol_code, symbol_type, epoch_ms(tick_time),
                            p.notation, price_unit, s.notation, size_unit)) AS expected_ref
    FROM ticks JOIN java AS p ON p.printed = price::VARCHAR JOIN java AS s ON s.printed = size::VARCHAR
    UNION
    SELECT 'book_levels', arrival_id, event_ref,
           sha256(concat_ws(chr(1), source_system_name, coalesce(exchange_code, ''), symbol_code,
                            coalesce(symbol_type, ''), epoch_ms(l2_time), side, level, max_level,
                            p.notation, price_unit, s.notation, size_unit))
    FROM book_levels JOIN java AS p ON p.printed = price::VARCHAR JOIN java AS s ON s.printed = size::VARCHAR
    UNION
    SELECT 'economic_data', arrival_id, event_ref,
           sha256(concat_ws(chr(1), source_system_name, publisher_code, release_code, epoch_ms(release_time),
                            release_field, notation, release_field_value_unit))
    FROM economic_data JOIN java ON printed = release_field_value::VARCHAR
)
SELECT * FROM hashed WHERE event_ref != expected_ref
