WITH books AS (
    SELECT source_system_name, symbol_code, l2_time,
           max(price) FILTER (counts AND side = 'bid' AND level = 1) AS best_bid,
           max(price) FILTER (counts AND side = 'ask' AND level = 1) AS best_ask,
           sum(if(counts AND side = 'bid', size / level, 0)) AS bid_depth,
           sum(if(counts AND side = 'ask', size / level, 0)) AS ask_depth
    FROM (SELECT *, price > 0 AND size > 0 AS counts FROM ${levels_in_force})
    GROUP BY ALL
)
SELECT source_system_name, symbol_code, l2_time, best_bid, best_ask, (best_bid + best_ask) / 2 AS mid,
       best_ask - best_bid AS spread, bid_depth, ask_depth, bid_depth / nullif(bid_depth + ask_depth, 0) AS imbalance
FROM books
