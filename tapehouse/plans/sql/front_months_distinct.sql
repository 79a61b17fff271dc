WITH firsts AS (
    SELECT *, left(expiry, 6) AS contract_month
    FROM ${listing_entries} WHERE is_latest AND conid IS NOT NULL AND expiry != ''
    QUALIFY row_number() OVER (PARTITION BY root, contract_month ORDER BY place) = 1
)
SELECT root,
       row_number() OVER (
           PARTITION BY root ORDER BY try_cast(contract_month AS INT) NULLS LAST, place)::INT AS front_rank,
       contract_month, conid, expiry
FROM firsts QUALIFY front_rank <= 8
