SELECT day.ingestion_date, country, state,
       count(DISTINCT id) FILTER (cleaned.ingestion_date = day.ingestion_date) AS listings,
       count(DISTINCT id) FILTER (cleaned.ingestion_date = day.previous_date) AS previous_listings,
       listings - previous_listings AS growth,
       growth / nullif(previous_listings, 0) * 100 AS growth_pct
FROM {{load_dates}} AS day
JOIN {{cleaned_bronze}} AS cleaned
  ON cleaned.ingestion_date BETWEEN day.previous_date AND day.ingestion_date
GROUP BY day.ingestion_date, country, state
