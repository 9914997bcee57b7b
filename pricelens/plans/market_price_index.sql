-- Each market's price level by day, from the items it also quoted on its previous day.
WITH means AS (
  SELECT market, item_key, period, avg(CAST(price AS DOUBLE)) AS mean
  FROM (SELECT DISTINCT * FROM quotes) WHERE price > 0 GROUP BY ALL),
days AS (
  SELECT market, period, lag(period) OVER (PARTITION BY market ORDER BY period) AS before
  FROM (SELECT DISTINCT market, period FROM means)),
changes AS (
  SELECT d.market, d.period, count(b.mean) AS items, CASE WHEN count(b.mean) > 0 THEN exp(avg(ln(a.mean / b.mean))) END AS change
  FROM days d JOIN means a ON a.market = d.market AND a.period = d.period
  LEFT JOIN means b ON b.market = d.market AND b.period = d.before AND b.item_key = a.item_key
  GROUP BY ALL)
SELECT market, period, items, change,
       100 * exp(coalesce(sum(ln(change)) OVER (PARTITION BY market ORDER BY period), 0)) AS price_index
FROM changes
