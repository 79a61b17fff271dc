SELECT * FROM economic_releases
QUALIFY row_number() OVER (
    PARTITION BY source_system_name, publisher_code, release_code ORDER BY ingestion_time DESC, arrival_id DESC) = 1
