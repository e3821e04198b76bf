WITH findings AS (
    SELECT unnest(['unaccepted', 'malformed', 'malformed', 'malformed', 'out_of_range',
                   'out_of_range']) AS metric,
           unnest(['brewery_type', 'id', 'phone', 'website_url', 'valid_latitude',
                   'valid_longitude']) AS column_or_keys,
           unnest([
               count(*) FILTER (brewery_type NOT IN (
                   'BAR', 'BREWPUB', 'CLOSED', 'CONTRACT', 'LARGE', 'MICRO', 'NANO', 'PLANNING',
                   'PROPRIETOR', 'REGIONAL', 'TAPROOM'
               )),
               count(*) FILTER (id NOT SIMILAR TO '[!-~]+'),
               count(*) FILTER (phone NOT SIMILAR TO '[-+(). ]*([0-9][-(). ]*){7,15}'),
               count(*) FILTER (website_url NOT SIMILAR TO '[Hh][Tt][Tt][Pp][Ss]?://[!-~]+'),
               count(*) FILTER (valid_latitude NOT BETWEEN -90 AND 90),
               count(*) FILTER (valid_longitude NOT BETWEEN -180 AND 180)
           ]) AS invalid_count,
           count(*) AS total_count
    FROM silver_listings
)
SELECT *, coalesce(invalid_count / nullif(total_count, 0) * 100, 0.0) AS pct_invalid FROM findings
