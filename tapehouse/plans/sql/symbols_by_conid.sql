SELECT conid, first(symbol_code ORDER BY listing_id DESC, place) AS symbol_code
FROM ${listing_entries} WHERE is_contract GROUP BY conid
