SELECT *,
       CASE WHEN id IS NULL THEN 'null_id' WHEN id = '' THEN 'empty_id'
            WHEN name IS NULL THEN 'null_name' WHEN name = '' THEN 'empty_name' END AS reason
FROM bronze_listings
WHERE reason IS NOT NULL
