WITH per_load AS (
    SELECT *, [name, brewery_type, city, phone, website_url] AS tracked
    FROM {{cleaned_bronze}}
    QUALIFY row_number() OVER (
        PARTITION BY id, ingestion_timestamp
        ORDER BY name DESC, brewery_type DESC NULLS LAST, city DESC NULLS LAST,
                 phone DESC NULLS LAST, website_url DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM per_load
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY ingestion_timestamp)
)
SELECT id, (row_number() OVER in_time)::INTEGER AS version_no,
       name, brewery_type, city, phone, website_url, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY id ORDER BY ingestion_timestamp)
