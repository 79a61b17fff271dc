SELECT row_number() OVER (ORDER BY source_system_name)::INT AS source_system_key, source_system_name
FROM (SELECT source_system_name FROM ticks UNION SELECT source_system_name FROM book_levels
      UNION SELECT source_system_name FROM economic_data UNION SELECT source_system_name FROM derivative_symbols
      UNION SELECT source_system_name FROM economic_releases)
