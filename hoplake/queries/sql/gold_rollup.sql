SELECT CASE grouping(country, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world'
       END AS place_level,
       grouping(brewery_type) = 1 AS all_types, country, state, city, brewery_type,
       count(*) AS breweries_qty, count(DISTINCT id) AS listings
FROM silver_listings
GROUP BY ROLLUP (country, state, city), ROLLUP (brewery_type)
HAVING count(*) > 0
