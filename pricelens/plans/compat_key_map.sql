-- Historical keys mapped to the key of the normalised spelling.
WITH k AS (SELECT item_key, max(name) AS name, max(quality) AS quality,
                  bool_or(coalesce(stattrack, false)) AS flag
           FROM catalog GROUP BY item_key),
n AS (SELECT item_key, quality,
             trim(regexp_replace(replace(name, 'StatTrak™', ''), '\s+', ' ', 'g')) AS n,
             flag OR contains(name, 'StatTrak™') AS f
      FROM k),
d AS (SELECT item_key, md5(n || '#' || coalesce(quality, 'None') || '#' || CASE WHEN f THEN 'True' ELSE 'False' END) AS default_key FROM n)
SELECT item_key, default_key, default_key <> item_key AS changed FROM d
