SELECT row_number() OVER (ORDER BY source_system_name, symbol_code)::INT AS instrument_key,
       source_system_name, symbol_code, symbol_type, underlying, tick_size, price_unit, contract_unit
FROM ${upsert_symbol_reference}
