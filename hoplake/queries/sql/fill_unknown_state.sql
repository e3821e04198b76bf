WITH usual AS (
    SELECT country, city, state AS by_city
    FROM silver_listings
    WHERE state NOT IN ('', 'UNKNOWN') AND country NOT IN ('', 'UNKNOWN') AND city <> ''
    GROUP BY country, city, state
    QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY count(*) DESC, state) = 1
),
stateless AS (
    SELECT id, country, city,
           nullif(nullif(upper(replace(trim(state_province, ' '), 'ß', 'ss')), ''), 'UNKNOWN')
               AS by_province
    FROM silver_listings
    WHERE coalesce(state, '') IN ('', 'UNKNOWN')
)
SELECT id, country, city, coalesce(by_province, by_city) AS filled_state,
       CASE WHEN by_province IS NOT NULL THEN 'state_province'
            WHEN by_city IS NOT NULL THEN 'city'
            ELSE 'none' END AS filled_from
FROM stateless LEFT JOIN usual USING (country, city)
