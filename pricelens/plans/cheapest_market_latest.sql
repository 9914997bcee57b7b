-- Cheapest market and price range of every key in the newest snapshots.
WITH q AS (SELECT DISTINCT * FROM quotes),
l AS (SELECT q.* FROM q JOIN (SELECT market, max(price_timestamp) AS ts FROM quotes GROUP BY market) m
        ON q.market = m.market AND q.price_timestamp = m.ts
      WHERE q.price > 0)
SELECT item_key, arg_min(market, (price, market)) AS cheapest_market, min(price) AS min_price,
       max(price) AS max_price, count(DISTINCT market) AS markets
FROM l GROUP BY item_key
