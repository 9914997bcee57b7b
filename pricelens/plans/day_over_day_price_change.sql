-- Change of each key's daily mean price against the previous calendar day, in percent.
WITH q AS (SELECT DISTINCT * FROM quotes),
a AS (
  SELECT market, period, item_key,
         CAST(((sum(CAST(price * 10000 AS BIGINT)) + 5 * count(price)) // (10 * count(price))) / 1000.0 AS DECIMAL(18,3)) AS avg_price
  FROM q GROUP BY market, period, item_key HAVING count(price) > 0)
SELECT cur.market, cur.item_key, cur.period, prev.avg_price AS prev_avg, cur.avg_price AS avg,
       (CAST(cur.avg_price AS DOUBLE) - CAST(prev.avg_price AS DOUBLE)) / CAST(prev.avg_price AS DOUBLE) * 100.0 AS change_pct
FROM a cur JOIN a prev
  ON cur.market = prev.market AND cur.item_key = prev.item_key AND prev.period = cur.period - INTERVAL 1 DAY
WHERE prev.avg_price > 0
