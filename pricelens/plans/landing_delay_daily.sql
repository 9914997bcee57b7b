-- Delay from crawl to first landing of each page, per market and crawl day.
WITH p AS (SELECT market, crawl_ts, page_no, min(landed_ts) AS landed_ts FROM raw_pages GROUP BY ALL),
d AS (SELECT *, (epoch_us(landed_ts) - epoch_us(crawl_ts)) / 1e6 AS delay FROM p)
SELECT market, CAST(CAST(crawl_ts AS TIMESTAMP) AS DATE) AS period, count(*) AS pages,
       min(delay) AS min_delay_s, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE CAST(CAST(landed_ts AS TIMESTAMP) AS DATE) > CAST(CAST(crawl_ts AS TIMESTAMP) AS DATE)) AS landed_next_day
FROM d GROUP BY ALL
