-- Quoted keys the catalog lacks.
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT market, item_key, count(*) AS rows, min(price_timestamp) AS first_seen, max(price_timestamp) AS last_seen
FROM q WHERE item_key NOT IN (SELECT item_key FROM catalog)
GROUP BY market, item_key
