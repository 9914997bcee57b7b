-- Open, high, low and close price per market, key and UTC hour.
WITH q AS (SELECT DISTINCT * FROM quotes WHERE price IS NOT NULL),
h AS (SELECT *, date_trunc('hour', price_timestamp) AS hour FROM q)
SELECT market, item_key, hour,
       arg_min(price, (price_timestamp, row_seq)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (price_timestamp, row_seq)) AS close,
       count(*) AS rows
FROM h GROUP BY market, item_key, hour
