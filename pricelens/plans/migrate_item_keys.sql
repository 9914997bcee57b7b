-- All stored quotes with the key of the normalised spelling; keys that the catalog lacks stay.
WITH k AS (
  SELECT item_key, max(quality) AS quality, trim(regexp_replace(replace(max(name), 'StatTrak™', ''), '\s+', ' ', 'g')) AS n,
         bool_or(coalesce(stattrack, false) OR contains(name, 'StatTrak™')) AS f
  FROM catalog GROUP BY item_key)
SELECT market, period, row_seq, price_timestamp,
       coalesce(md5(n || '#' || coalesce(quality, 'None') || '#' || CASE WHEN f THEN 'True' ELSE 'False' END), item_key) AS item_key,
       price, url, market_cup
FROM quotes LEFT JOIN k USING (item_key)
