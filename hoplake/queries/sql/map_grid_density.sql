WITH typed AS (
    SELECT zoom, floor(valid_latitude / size)::INTEGER AS cell_y,
           floor(valid_longitude / size)::INTEGER AS cell_x, brewery_type, count(*) AS n
    FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]) AS size FROM {{located}})
    GROUP BY ALL
)
SELECT zoom, cell_y, cell_x, sum(n)::BIGINT AS breweries_qty,
       first(brewery_type ORDER BY n DESC, brewery_type) FILTER (brewery_type <> '') AS top_type
FROM typed
GROUP BY ALL
