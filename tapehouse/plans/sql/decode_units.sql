WITH measured AS (
    SELECT 'ticks' AS table_name, arrival_id, unnest(['price', 'size', 'open_interest']) AS field,
           unnest([price, size, open_interest::DOUBLE]) AS raw_value,
           unnest([price_unit, size_unit, open_interest_unit]) AS unit
    FROM ticks
    UNION
    SELECT 'economic_data', arrival_id, 'release_field_value', release_field_value, release_field_value_unit
    FROM economic_data
)
SELECT *, try_cast(regexp_extract(unit, '(?s)^([0-9]+(\.[0-9]+)?)_(.+)$', 1) AS DOUBLE) AS amount,
       nullif(regexp_extract(unit, '(?s)^([0-9]+(\.[0-9]+)?)_(.+)$', 3), '') AS unit_name,
       if(isfinite(raw_value), raw_value * amount, NULL) AS base_value
FROM measured WHERE raw_value IS NOT NULL
