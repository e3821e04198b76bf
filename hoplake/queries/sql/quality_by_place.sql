WITH copies AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS anywhere,
           count(*) OVER (PARTITION BY id, country, state) AS here
    FROM silver_listings
)
SELECT country, state, count(*) AS total_count,
       count(*) / sum(count(*)) OVER () * 100 AS pct_of_layer,
       count(DISTINCT id) FILTER (here > 1) AS duplicate_ids,
       count(DISTINCT id) FILTER (anywhere > here) AS shared_ids,
       count(*) - count(brewery_type) AS null_types, count(*) FILTER (name = '') AS empty_names
FROM copies
GROUP BY country, state
