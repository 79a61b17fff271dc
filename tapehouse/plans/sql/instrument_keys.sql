SELECT instrument_key, dense_rank() OVER (ORDER BY source_system_name)::INT AS source_system_key,
       source_system_name, symbol_code
FROM ${build_dim_instrument}
