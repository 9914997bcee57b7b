-- All distinct rows of each market's newest snapshot.
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT market, period, row_seq, price_timestamp, item_key, price, url, market_cup
FROM q WHERE (market, price_timestamp) IN (SELECT (market, max(price_timestamp)) FROM quotes GROUP BY market)
