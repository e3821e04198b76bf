SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       country, longitude, latitude, phone, website_url, state, street,
       TIMESTAMPTZ '2024-01-31 12:00:00+00' AS ingestion_timestamp,
       DATE '2024-01-31' AS ingestion_date
FROM silver_listings
