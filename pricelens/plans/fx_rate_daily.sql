-- Daily range and mean of each currency's rate.
WITH r AS (SELECT DISTINCT crawl_ts, payload FROM rate_pages WHERE json_valid(payload)),
k AS (SELECT crawl_ts, payload, unnest(json_keys(payload, '$.rates')) AS currency FROM r
      WHERE json_type(payload, '$.rates') = 'OBJECT'),
x AS (SELECT crawl_ts, currency, CAST(json_extract_string(payload, '$.rates."' || currency || '"') AS DECIMAL(18,8)) AS rate FROM k)
SELECT CAST(CAST(crawl_ts AS TIMESTAMP) AS DATE) AS day, currency, count(DISTINCT crawl_ts) AS crawls,
       min(rate) AS min_rate, max(rate) AS max_rate, avg(CAST(rate AS DOUBLE)) AS avg_rate
FROM x GROUP BY ALL
