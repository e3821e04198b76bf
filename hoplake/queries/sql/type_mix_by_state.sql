SELECT *, state_share / country_share AS concentration
FROM (
    SELECT country, state, brewery_type, count(*) AS breweries_qty,
           count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS state_share,
           sum(count(*)) OVER (PARTITION BY country, brewery_type)
               / sum(count(*)) OVER (PARTITION BY country) AS country_share
    FROM silver_listings
    GROUP BY country, state, brewery_type
)
