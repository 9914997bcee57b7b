-- First and last quote of each key, its first market, and market and day counts.
SELECT item_key, min(price_timestamp) AS first_seen, arg_min(market, (price_timestamp, market)) AS first_market,
       max(price_timestamp) AS last_seen, count(DISTINCT market) AS markets, count(DISTINCT period) AS days
FROM quotes GROUP BY item_key
