-- Cheapest and dearest positive price of each key in every 20-minute round.
WITH q AS (SELECT DISTINCT *, time_bucket(INTERVAL 20 MINUTE, CAST(price_timestamp AS TIMESTAMP)) AS slot FROM quotes),
s AS (SELECT market, slot, max(price_timestamp) AS ts FROM q GROUP BY market, slot),
r AS (SELECT q.* FROM q JOIN s ON q.market = s.market AND q.slot = s.slot AND q.price_timestamp = s.ts
      WHERE q.price > 0)
SELECT slot AS round_start, item_key,
       arg_min(market, (price, market)) AS cheapest_market, min(price) AS min_price,
       arg_min(market, (-price, market)) AS dearest_market, max(price) AS max_price,
       CAST(max(price) - min(price) AS DECIMAL(19,4)) AS spread, count(DISTINCT market) AS markets
FROM r GROUP BY slot, item_key
