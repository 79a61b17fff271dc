SELECT table_name, arrival_id FROM ${screened_rows} WHERE NOT (not_finite OR unlisted OR bad_level OR outside_domain)
