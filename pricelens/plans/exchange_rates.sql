-- One rate per tradeit crawl and currency from the landed rate responses.
WITH r AS (SELECT DISTINCT crawl_ts, payload FROM rate_pages WHERE json_valid(payload)),
k AS (SELECT crawl_ts, payload, unnest(json_keys(payload, '$.rates')) AS currency FROM r
      WHERE json_type(payload, '$.rates') = 'OBJECT')
SELECT crawl_ts, currency, CAST(json_extract_string(payload, '$.rates."' || currency || '"') AS DECIMAL(18,8)) AS rate
FROM k
