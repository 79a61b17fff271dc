SELECT row_number() OVER (ORDER BY source_system_name, publisher_code, release_code)::INT AS release_key,
       source_system_name, publisher_code, release_code, release_frequency, release_content
FROM ${current_releases}
