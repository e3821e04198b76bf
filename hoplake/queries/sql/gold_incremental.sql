WITH candidates AS (
    SELECT *, unnest(['before', 'after']) AS moment FROM silver_listings
    UNION ALL
    SELECT *, 'after' FROM {{cleaned_bronze}}
),
latest AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY moment, id
        ORDER BY ingestion_timestamp DESC, brewery_type DESC NULLS LAST,
                 country DESC NULLS LAST, state DESC NULLS LAST
    ) = 1
)
SELECT brewery_type, country, state, count(*) FILTER (moment = 'before') AS qty_before,
       count(*) FILTER (moment = 'after') AS breweries_qty
FROM latest
GROUP BY ALL
HAVING breweries_qty > 0
