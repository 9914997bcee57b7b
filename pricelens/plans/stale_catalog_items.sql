-- Catalog keys no quote uses.
SELECT item_key, max(name) AS name, max(quality) AS quality
FROM catalog WHERE item_key NOT IN (SELECT item_key FROM quotes)
GROUP BY item_key
