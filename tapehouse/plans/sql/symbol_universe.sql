WITH contracts AS (
    SELECT * FROM ${listing_entries} WHERE is_latest AND is_contract
    QUALIFY row_number() OVER (PARTITION BY root, conid ORDER BY place) = 1
), fronts AS (
    SELECT root, row_number() OVER (PARTITION BY root ORDER BY expiry, place)::INT AS front_rank,
           conid, expiry, symbol_code
    FROM contracts
)
SELECT *, row_number() OVER (ORDER BY expiry, root, front_rank) - 1 AS universe_index FROM fronts WHERE front_rank <= 7
