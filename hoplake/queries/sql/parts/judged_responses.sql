-- Every response, with its objects if it is usable.
SELECT * EXCLUDE (items),
       CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)
            THEN items END AS objects
FROM (
    SELECT *,
           CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS items
    FROM listing_pages
)
