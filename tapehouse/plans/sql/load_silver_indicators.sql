WITH scoped AS (
    SELECT * REPLACE (CASE indicator_scope WHEN 'tick' THEN 'derivatives_tick_market_data'
                                           WHEN 'l2' THEN 'derivatives_l2_market_data'
                                           WHEN 'release' THEN 'numeric_economic_data'
                                           ELSE indicator_scope END AS indicator_scope)
    FROM indicators
), terms AS (SELECT * FROM data_dictionary WHERE kind = 'domain')
SELECT category_schema_ref, indicator_scope, indicator_name,
       * EXCLUDE (category_schema_ref, indicator_scope, indicator_name),
       strftime(market_event_time AT TIME ZONE 'UTC', '%Y-%m') AS event_month
FROM scoped
WHERE indicator_scope IN ('derivatives_tick_market_data', 'derivatives_l2_market_data', 'numeric_economic_data')
  AND isfinite(indicator_value)
  AND source_system_name IN (SELECT term FROM terms WHERE category_field = 'source_system_name')
  AND indicator_value_unit IN (SELECT term FROM terms WHERE category_field = 'indicator_value_unit')
QUALIFY row_number() OVER (
    PARTITION BY category_schema_ref, indicator_scope, indicator_name ORDER BY arrival_id DESC) = 1
