WITH filled AS (
    SELECT *, lag(level) OVER nearer = level - 1
              AND if(side = 'ask', price < lag(price) OVER nearer, price > lag(price) OVER nearer) AS inverted
    FROM ${levels_in_force} WHERE side_changed AND price > 0
    WINDOW nearer AS (PARTITION BY source_system_name, symbol_code, side, l2_time ORDER BY level)
)
SELECT source_system_name, symbol_code, side, l2_time, count(*) FILTER (inverted) > 0 AS out_of_order,
       max(level) > count(*) AS has_hole, count(*)::INT AS filled_levels
FROM filled GROUP BY ALL HAVING out_of_order OR has_hole
