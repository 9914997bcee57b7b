-- Snapshots priced five times above or below what their items usually cost that day.
WITH levels AS (
  SELECT market, period, item_key, price_timestamp, min(price) AS level FROM quotes WHERE price > 0 GROUP BY ALL),
usual AS (SELECT market, period, item_key, median(CAST(level AS DOUBLE)) AS usual FROM levels GROUP BY ALL),
ratios AS (
  SELECT market, price_timestamp, count(*) AS items, median(level / usual) AS median_ratio
  FROM levels JOIN usual USING (market, period, item_key) GROUP BY ALL)
SELECT *, median_ratio > 5 OR median_ratio < 0.2 AS wrong_currency FROM ratios
