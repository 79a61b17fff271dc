-- Each trade once for every release that bears on its commodity.
SELECT t.*, r.source_system_name AS release_source, r.publisher_code, r.release_code
FROM ${finite_trades} AS t
JOIN ${upsert_symbol_reference} AS s USING (source_system_name, symbol_code)
JOIN (SELECT *, unnest(list_distinct(underlyings)) AS underlying FROM ${current_releases}) AS r USING (underlying)
