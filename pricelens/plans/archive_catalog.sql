-- Every catalog row, copies included.
SELECT item_key, name, quality, stattrack FROM catalog
