SELECT * FROM silver_listings
WHERE valid_latitude BETWEEN -90 AND 90 AND valid_longitude BETWEEN -180 AND 180
  AND NOT (valid_latitude = 0 AND valid_longitude = 0)
