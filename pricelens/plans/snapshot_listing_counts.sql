-- Listings of each item key in every snapshot.
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT market, price_timestamp, item_key, min(period) AS period, count(*) AS listings
FROM q GROUP BY market, price_timestamp, item_key
