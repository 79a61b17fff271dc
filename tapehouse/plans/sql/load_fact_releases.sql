WITH members AS (
    SELECT *, dense_rank() OVER (ORDER BY source_system_name)::INT AS source_system_key FROM ${build_dim_release}
)
SELECT strftime(release_time AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_key, source_system_key, release_key,
       source_system_name, publisher_code, release_code, release_time,
       release_field, release_field_value, release_field_value_unit
FROM economic_data JOIN members USING (source_system_name, publisher_code, release_code)
WHERE arrival_id IN (SELECT arrival_id FROM ${qualified_rows} WHERE table_name = 'economic_data')
QUALIFY row_number() OVER (
    PARTITION BY source_system_name, release_code, release_time, release_field ORDER BY arrival_id DESC) = 1
