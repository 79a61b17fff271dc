SELECT *, 0::BIGINT AS orphan_rows
FROM (VALUES
    ('load_silver_ticks', 'silver', (SELECT count(*) FROM ${load_silver_ticks})),
    ('load_silver_book_levels', 'silver', (SELECT count(*) FROM ${load_silver_book_levels})),
    ('load_silver_indicators', 'silver', (SELECT count(*) FROM ${load_silver_indicators})),
    ('build_dim_date', 'gold', (SELECT count(*) FROM ${build_dim_date})),
    ('build_dim_source_system', 'gold', (SELECT count(*) FROM ${build_dim_source_system})),
    ('build_dim_instrument', 'gold', (SELECT count(*) FROM ${build_dim_instrument})),
    ('build_dim_release', 'gold', (SELECT count(*) FROM ${build_dim_release})),
    ('load_fact_ticks', 'gold', (SELECT count(*) FROM ${load_fact_ticks})),
    ('load_fact_book_levels', 'gold', (SELECT count(*) FROM ${load_fact_book_levels})),
    ('load_fact_releases', 'gold', (SELECT count(*) FROM ${load_fact_releases})),
    ('load_fact_candles', 'gold', (SELECT count(*) FROM ${load_fact_candles})),
    ('load_mart_5m_candles', 'mart', (SELECT count(*) FROM ${load_mart_5m_candles}))
) AS report(job, layer, row_count)
