-- Row stock, next row's stock in the day (0 after the last) and the clamped fall.
WITH q AS (SELECT DISTINCT * FROM quotes),
s AS (
  SELECT *, CASE WHEN market = 'csgomarket'
                 THEN CAST(count(*) OVER (PARTITION BY market, period, item_key, price_timestamp) AS INTEGER)
                 ELSE market_cup END AS stock
  FROM q),
n AS (
  SELECT *, lead(stock, 1, 0) OVER (PARTITION BY market, period, item_key ORDER BY price_timestamp, row_seq) AS next_stock
  FROM s)
SELECT market, period, item_key, price_timestamp, row_seq, stock, next_stock,
       CAST(stock AS BIGINT) - next_stock AS change,
       CASE WHEN stock - next_stock < 0 THEN 0 ELSE CAST(stock AS BIGINT) - next_stock END AS sold
FROM n
