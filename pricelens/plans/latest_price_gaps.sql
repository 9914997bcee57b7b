-- Every listing pair of two markets' newest snapshots with equal key.
WITH q AS (SELECT DISTINCT * FROM quotes),
l AS (SELECT q.* FROM q JOIN (SELECT market, max(price_timestamp) AS ts FROM quotes GROUP BY market) m
        ON q.market = m.market AND q.price_timestamp = m.ts)
SELECT a.price_timestamp, a.item_key, 'market.' || a.market AS market_1, a.price AS price_1,
       'market.' || b.market AS market_2, b.price AS price_2,
       CAST(abs(a.price - b.price) AS DECIMAL(19,4)) AS delta_price, a.url AS url_1, b.url AS url_2
FROM l a JOIN l b ON a.item_key = b.item_key AND a.market < b.market
