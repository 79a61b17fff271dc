SELECT root, conid, expiry, symbol_code, min(listing_id) AS first_listing_id, max(listing_id) AS last_listing_id
FROM ${listing_entries} WHERE is_contract GROUP BY ALL
