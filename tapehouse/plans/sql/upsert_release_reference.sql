SELECT source_system_name, publisher_code, release_code,
       * EXCLUDE (source_system_name, publisher_code, release_code, underlyings),
       if(len(underlyings) = 0, '', array_to_string(underlyings, ',')) AS underlyings
FROM ${current_releases}
