WITH bodies AS (
    SELECT listing_id, if(json_valid(body), body, NULL)::JSON AS body FROM contract_listings
), roots AS (
    SELECT listing_id, body, unnest(json_keys(body)) AS root FROM bodies WHERE json_type(body) = 'OBJECT'
), arrays AS (
    SELECT listing_id, root, json_extract(body -> root, '$[*]') AS entries,
           listing_id = max(listing_id) OVER (PARTITION BY root) AS is_latest
    FROM roots WHERE json_type(body -> root) = 'ARRAY'
), entries AS (
    SELECT listing_id, root, is_latest, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM arrays
)
SELECT listing_id, root, is_latest, place,
       if(json_type(entry -> 'conid') IN ('BIGINT', 'UBIGINT'), try_cast(entry ->> 'conid' AS BIGINT), NULL) AS conid,
       entry ->> 'expirationDate' AS expiry,
       conid IS NOT NULL AND regexp_full_match((entry -> 'expirationDate')::VARCHAR, '[0-9]{8}') AS is_contract,
       concat(root, split('FGHJKMNQUVXZ', '')[try_cast(expiry[5:6] AS INT)], expiry[3:4]) AS symbol_code
FROM entries
