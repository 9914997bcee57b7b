-- Pair-log mentions of each key per market, for keys the market still quotes.
WITH m AS (SELECT DISTINCT market, item_key FROM quotes)
SELECT m.market, m.item_key, count(*) AS counter
FROM m JOIN pair_log p
  ON p.item_key = m.item_key AND ('market.' || m.market = p.market_1 OR 'market.' || m.market = p.market_2)
GROUP BY m.market, m.item_key
