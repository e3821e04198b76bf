SELECT row_number() OVER (
           ORDER BY count(*) DESC, brewery_type NULLS FIRST, country NULLS FIRST,
                    state NULLS FIRST, city NULLS FIRST
       )::INTEGER AS group_rank,
       brewery_type, country, state, city, count(*) AS breweries_qty
FROM silver_listings
GROUP BY brewery_type, country, state, city
QUALIFY group_rank <= 5
