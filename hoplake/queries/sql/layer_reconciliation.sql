WITH newest AS (
    SELECT id, count(*) AS n,
           list_sort(list(DISTINCT [name, brewery_type, country, state, city])) AS versions
    FROM {{cleaned_bronze}}
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM bronze_listings)
    GROUP BY id
),
stored AS (
    SELECT id, count(*) AS n,
           list_sort(list(DISTINCT [name, brewery_type, country, state, city])) AS versions
    FROM silver_listings
    GROUP BY id
)
SELECT id, coalesce(newest.n, 0) AS bronze_rows, coalesce(stored.n, 0) AS silver_rows,
       CASE WHEN stored.n IS NULL THEN 'only_bronze'
            WHEN newest.n IS NULL THEN 'only_silver'
            WHEN newest.versions IS NOT DISTINCT FROM stored.versions THEN 'agrees'
            ELSE 'differs' END AS status
FROM newest FULL JOIN stored USING (id)
