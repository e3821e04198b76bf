WITH dated AS (
    SELECT load_no,
           nullif(coalesce(upper(replace(trim(country, ' '), 'ß', 'ss')), 'UNKNOWN'), '') AS country
    FROM bronze_listings JOIN {{load_dates}} USING (ingestion_date)
),
compared AS (
    SELECT ingestion_date, country, least(dates.load_no - 1, 3) AS dates_before,
           count(*) FILTER (dated.load_no = dates.load_no) AS row_count,
           count(*) FILTER (dated.load_no < dates.load_no) AS rows_before
    FROM {{load_dates}} AS dates
    JOIN dated ON dated.load_no BETWEEN dates.load_no - 3 AND dates.load_no
    WHERE dates.load_no > 1
    GROUP BY ALL
)
SELECT ingestion_date, country, row_count, rows_before / dates_before AS baseline_rows,
       (row_count - baseline_rows) / nullif(baseline_rows, 0) * 100 AS change_pct,
       2 * abs(row_count * dates_before - rows_before) > rows_before AS alarm
FROM compared
