-- Cheapest and dearest market by mean positive price per day and key.
WITH q AS (SELECT DISTINCT * FROM quotes WHERE price > 0),
a AS (SELECT period, item_key, market, CAST(sum(price) AS DOUBLE) / count(price) AS avg
      FROM q GROUP BY period, item_key, market),
r AS (
  SELECT period, item_key,
         arg_min(market, (avg, market)) AS low_market, min(avg) AS low_avg,
         arg_min(market, (-avg, market)) AS high_market, max(avg) AS high_avg,
         count(*) AS n
  FROM a GROUP BY period, item_key)
SELECT period, item_key, low_market, low_avg, high_market, high_avg,
       high_avg - low_avg AS spread, (high_avg - low_avg) / low_avg * 100.0 AS spread_pct
FROM r WHERE n >= 2
