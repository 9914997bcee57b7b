-- Keys quoted on exactly m markets, per day.
WITH k AS (SELECT period, item_key, CAST(count(DISTINCT market) AS INTEGER) AS markets
           FROM quotes GROUP BY period, item_key)
SELECT period, markets, count(*) AS items FROM k GROUP BY period, markets
