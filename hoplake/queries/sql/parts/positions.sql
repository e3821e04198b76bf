SELECT id, valid_latitude AS latitude, valid_longitude AS longitude
FROM {{located}}
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ingestion_timestamp DESC, valid_latitude, valid_longitude
) = 1
