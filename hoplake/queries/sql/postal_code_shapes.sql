SELECT country,
       regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g')
           AS shape,
       count(*) AS row_count, count(*) FILTER (fl_valid_postal_code) AS flagged_valid,
       count(*) / sum(count(*)) OVER (PARTITION BY country) * 100 AS pct_of_country,
       min(postal_code) AS example_code
FROM silver_listings
GROUP BY country, shape
