-- Lowest and highest non-null price of each item key in every snapshot.
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT market, price_timestamp, item_key, count(*) AS listings, min(price) AS min_price, max(price) AS max_price
FROM q GROUP BY market, price_timestamp, item_key
