-- Each distinct catalog row against the hash of its own name, wear and flag.
WITH c AS (SELECT DISTINCT * FROM catalog),
e AS (SELECT *, md5(name || '#' || coalesce(quality, 'None') || '#' ||
                    CASE WHEN stattrack IS NULL THEN 'None' WHEN stattrack THEN 'True' ELSE 'False' END) AS expected_key
      FROM c)
SELECT item_key, name, quality, stattrack, expected_key, expected_key = item_key AS matches FROM e
