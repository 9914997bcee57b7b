-- One catalog row per key with its copy count.
SELECT item_key, max(name) AS name, max(quality) AS quality, bool_or(stattrack) AS stattrack, count(*) AS copies
FROM catalog GROUP BY item_key
