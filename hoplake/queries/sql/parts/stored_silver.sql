-- A folder name cannot be empty, so an empty place is stored as null.
SELECT * REPLACE (nullif(country, '') AS country, nullif(state, '') AS state) FROM silver_listings
