WITH raw AS (SELECT * FROM bronze_listings)
SELECT * FROM {{cleaned_raw}}
