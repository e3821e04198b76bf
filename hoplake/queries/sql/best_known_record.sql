WITH latest AS (
    SELECT row_id AS id, column_name, trim(value, ' ') AS known
    FROM {{raw_values}}
    WHERE known <> ''
    QUALIFY row_number() OVER (
        PARTITION BY row_id, column_name ORDER BY ingestion_timestamp DESC, known DESC
    ) = 1
),
records AS (
    SELECT id, map_from_entries(list((column_name, known))) AS known FROM latest GROUP BY id
),
seen AS (
    SELECT id, max(ingestion_timestamp) AS last_seen FROM bronze_listings WHERE id <> '' GROUP BY id
)
SELECT id, known['name'] AS name, known['brewery_type'] AS brewery_type,
       known['address_1'] AS address_1, known['city'] AS city, known['state'] AS state,
       known['postal_code'] AS postal_code, known['country'] AS country, known['phone'] AS phone,
       known['website_url'] AS website_url, last_seen
FROM seen LEFT JOIN records USING (id)
