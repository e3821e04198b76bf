-- One row per raw row and source field.
SELECT ingestion_date, ingestion_timestamp, id AS row_id, name AS row_name,
       unnest(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
               'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone',
               'website_url', 'state', 'street']) AS column_name,
       unnest(range(16)) AS column_no,
       unnest([id, name, brewery_type, address_1, address_2, address_3, city, state_province,
               postal_code, country, longitude, latitude, phone, website_url, state, street
       ]) AS value
FROM bronze_listings
