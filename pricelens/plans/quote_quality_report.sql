-- Daily data-quality counts per market.
WITH q AS (SELECT DISTINCT * FROM quotes),
stored AS (SELECT market, period, count(*) AS stored_rows FROM quotes GROUP BY market, period),
k AS (SELECT DISTINCT item_key FROM catalog)
SELECT q.market, q.period, s.stored_rows, s.stored_rows - count(*) AS repeated_rows,
       count(*) FILTER (WHERE price IS NULL) AS null_prices,
       count(*) FILTER (WHERE price <= 0) AS nonpositive_prices,
       count(*) FILTER (WHERE market_cup IS NULL) AS null_stock,
       count(*) FILTER (WHERE q.item_key NOT IN (SELECT item_key FROM k)) AS unknown_keys,
       count(DISTINCT q.item_key) AS items
FROM q JOIN stored s ON q.market = s.market AND q.period = s.period
GROUP BY q.market, q.period, s.stored_rows
