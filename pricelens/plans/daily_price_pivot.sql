-- Each market's half-up mean price per day and key, side by side.
WITH q AS (SELECT DISTINCT * FROM quotes),
a AS (
  SELECT period, item_key, market,
         CASE WHEN count(price) > 0 THEN
           CAST(((sum(CAST(price * 10000 AS BIGINT)) + 5 * count(price)) // (10 * count(price))) / 1000.0 AS DECIMAL(18,3))
         END AS avg_price
  FROM q GROUP BY period, item_key, market)
SELECT period, item_key,
       max(avg_price) FILTER (WHERE market = 'csgomarket') AS csgomarket,
       max(avg_price) FILTER (WHERE market = 'lisskins') AS lisskins,
       max(avg_price) FILTER (WHERE market = 'skinbaron') AS skinbaron,
       max(avg_price) FILTER (WHERE market = 'tradeit') AS tradeit
FROM a GROUP BY period, item_key
