WITH cities AS (
    SELECT country, state, city, count(DISTINCT id) AS listings
    FROM silver_listings
    WHERE city <> ''
    GROUP BY ALL
)
SELECT country, state,
       row_number() OVER (in_state ORDER BY listings DESC, city)::INTEGER AS city_rank,
       city, listings, listings / sum(listings) OVER in_state * 100 AS pct_of_state
FROM cities
WINDOW in_state AS (PARTITION BY country, state)
QUALIFY city_rank <= 3
