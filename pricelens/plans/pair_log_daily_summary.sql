-- Daily summary of the logged gaps for each pair of markets.
WITH p AS (SELECT DISTINCT * FROM pair_log)
SELECT CAST(CAST(price_timestamp AS TIMESTAMP) AS DATE) AS period, market_1, market_2,
       count(*) AS pairs, count(DISTINCT item_key) AS items,
       count(*) FILTER (WHERE delta_price = 0) AS zero_gaps,
       max(delta_price) AS max_delta, avg(CAST(delta_price AS DOUBLE)) AS avg_delta
FROM p GROUP BY ALL
