SELECT DISTINCT event_id, symbol_code, received_at, operation, side, book_position, price, size,
       CASE WHEN NOT regexp_full_match(size, '|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'unreadable_size'
            WHEN coalesce(operation, -1) NOT IN (0, 1, 2) THEN 'bad_operation'
            WHEN coalesce(side, -1) NOT IN (0, 1) THEN 'bad_side'
            WHEN coalesce(book_position, -1) NOT BETWEEN 0 AND 11 THEN 'bad_position'
            WHEN operation != 2 AND (price IS NULL OR isnan(price) OR price < 0) THEN 'bad_price'
            WHEN operation != 2 AND try_cast(size AS DOUBLE) < 0 THEN 'negative_size' END AS reason
FROM socket_events WHERE leg = 'depth' AND kind = 'data' AND reason IS NOT NULL
