-- Sum of falls in stock between consecutive rows only, per market, day and key.
WITH q AS (SELECT DISTINCT * FROM quotes),
s AS (
  SELECT *, CASE WHEN market = 'csgomarket'
                 THEN CAST(count(*) OVER (PARTITION BY market, period, item_key, price_timestamp) AS INTEGER)
                 ELSE market_cup END AS stock
  FROM q),
n AS (
  SELECT *, lead(stock) OVER (PARTITION BY market, period, item_key ORDER BY price_timestamp, row_seq) AS next_stock
  FROM s)
SELECT market, period, item_key,
       CAST(sum(CASE WHEN stock - next_stock < 0 THEN 0 ELSE stock - next_stock END) AS BIGINT) AS units_sold
FROM n GROUP BY market, period, item_key
