SELECT country, postal_code, state, count(*) AS row_count,
       first_value(state) OVER commonest AS usual_state,
       first_value(count(*)) OVER commonest AS usual_count
FROM silver_listings
WHERE country NOT IN ('', 'UNKNOWN') AND state NOT IN ('', 'UNKNOWN')
  AND regexp_matches(replace(postal_code, '0', ''), '[\p{L}\p{Nd}]')
GROUP BY country, postal_code, state
WINDOW commonest AS (PARTITION BY country, postal_code ORDER BY count(*) DESC, state)
QUALIFY state <> usual_state
