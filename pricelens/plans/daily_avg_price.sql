-- Mean listed price per market, day and item key, half-up to 3 places (exact integer arithmetic).
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT market, period, item_key,
       count(*) AS listings,
       count(price) AS priced,
       CASE WHEN count(price) > 0 THEN
         CAST(((sum(CAST(price * 10000 AS BIGINT)) + 5 * count(price)) // (10 * count(price))) / 1000.0 AS DECIMAL(18,3))
       END AS avg_price
FROM q GROUP BY market, period, item_key
