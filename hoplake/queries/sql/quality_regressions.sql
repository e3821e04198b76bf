WITH daily AS (
    SELECT ingestion_date, column_name, count(*) AS n,
           count(*) FILTER (coalesce(trim(value, ' '), '') = '') AS missing
    FROM {{raw_values}}
    GROUP BY ALL
),
pooled AS (
    SELECT *, sum(n) OVER earlier AS n_before, sum(missing) OVER earlier AS missing_before
    FROM daily
    WINDOW earlier AS (
        PARTITION BY column_name ORDER BY ingestion_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
)
SELECT ingestion_date, column_name, missing / n * 100 AS pct_missing,
       missing_before / n_before * 100 AS baseline_pct,
       coalesce(20 * (missing * n_before - missing_before * n) > n * n_before, false) AS alarm
FROM pooled
