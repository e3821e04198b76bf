-- The records of every usable response.
SELECT fetch_id, run_id, page, fetched_at, record_no::INTEGER AS record_no,
       item ->> 'id' AS id, item ->> 'name' AS name, item ->> 'brewery_type' AS brewery_type,
       item ->> 'address_1' AS address_1, item ->> 'address_2' AS address_2,
       item ->> 'address_3' AS address_3, item ->> 'city' AS city,
       item ->> 'state_province' AS state_province, item ->> 'postal_code' AS postal_code,
       item ->> 'country' AS country, item ->> 'longitude' AS longitude,
       item ->> 'latitude' AS latitude, item ->> 'phone' AS phone,
       item ->> 'website_url' AS website_url, item ->> 'state' AS state, item ->> 'street' AS street
FROM (
    SELECT fetch_id, run_id, page, fetched_at,
           unnest(objects) AS item, generate_subscripts(objects, 1) AS record_no
    FROM {{judged_responses}}
)
