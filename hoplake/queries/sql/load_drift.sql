WITH standard AS (
    SELECT ingestion_date, column_name, upper(replace(trim(value, ' '), 'ß', 'ss')) AS text,
           if(column_name = 'brewery_type', text, nullif(coalesce(text, 'UNKNOWN'), '')) AS cleaned
    FROM {{raw_values}}
    WHERE column_name IN ('brewery_type', 'country', 'state')
),
counted AS (
    SELECT dates.ingestion_date, column_name, cleaned,
           count(*) FILTER (standard.ingestion_date = dates.ingestion_date) AS later,
           count(*) FILTER (standard.ingestion_date = previous_date) AS earlier
    FROM {{load_dates}} AS dates
    JOIN standard ON standard.ingestion_date BETWEEN previous_date AND dates.ingestion_date
    GROUP BY ALL
),
changes AS (
    SELECT *, later * sum(earlier) OVER mix - earlier * sum(later) OVER mix AS change,
           sum(earlier) OVER mix * sum(later) OVER mix AS whole
    FROM counted
    WINDOW mix AS (PARTITION BY ingestion_date, column_name)
)
SELECT ingestion_date, column_name, sum(abs(change)) / max(whole) * 50 AS drift_pct,
       first(cleaned ORDER BY abs(change) DESC, cleaned NULLS FIRST) AS top_value,
       first(change / whole * 100 ORDER BY abs(change) DESC, cleaned NULLS FIRST) AS top_change_pct
FROM changes
GROUP BY ingestion_date, column_name
