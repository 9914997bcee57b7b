-- Each past price gap with what the dearer market paid within the next 24 hours.
WITH levels AS (
  SELECT market, item_key, price_timestamp AS ts, min(price) AS price FROM quotes WHERE price > 0 GROUP BY ALL),
counted AS (
  SELECT market, time_bucket(INTERVAL 20 MINUTE, CAST(price_timestamp AS TIMESTAMP)) AS slot, max(price_timestamp) AS ts
  FROM quotes GROUP BY ALL),
newest AS (SELECT market, max(price_timestamp) AS ts FROM quotes GROUP BY market),
offers AS (SELECT l.*, c.slot FROM levels l JOIN counted c USING (market, ts)),
gaps AS (
  SELECT s.slot AS slot_start, s.item_key, b.market AS buy_market, s.market AS sell_market,
         b.price AS buy_price, s.price AS sell_price, s.ts AS entry_time
  FROM offers b JOIN offers s ON b.slot = s.slot AND b.item_key = s.item_key AND b.price < s.price
  JOIN newest n ON n.market = s.market AND s.ts + INTERVAL 24 HOUR <= n.ts),
exits AS (
  SELECT g.*, e.ts AS exit_time, e.price AS exit_price
  FROM gaps g ASOF LEFT JOIN levels e ON e.market = g.sell_market AND e.item_key = g.item_key AND g.entry_time + INTERVAL 24 HOUR >= e.ts)
SELECT slot_start, item_key, buy_market, sell_market, buy_price, sell_price, entry_time,
       CASE WHEN exit_time > entry_time THEN exit_time END AS exit_time,
       CASE WHEN exit_time > entry_time THEN exit_price END AS exit_price,
       CAST(sell_price - buy_price AS DECIMAL(19,4)) AS expected,
       CAST(CASE WHEN exit_time > entry_time THEN exit_price - buy_price END AS DECIMAL(19,4)) AS realised
FROM exits
