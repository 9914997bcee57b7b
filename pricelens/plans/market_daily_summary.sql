-- Snapshots, distinct rows, keys and units sold per market and day.
WITH q AS (SELECT DISTINCT * FROM quotes),
s AS (
  SELECT *, CASE WHEN market = 'csgomarket'
                 THEN CAST(count(*) OVER (PARTITION BY market, period, item_key, price_timestamp) AS INTEGER)
                 ELSE market_cup END AS stock
  FROM q),
n AS (SELECT *, lead(stock, 1, 0) OVER (PARTITION BY market, period, item_key ORDER BY price_timestamp, row_seq) AS next_stock FROM s),
u AS (SELECT market, period, item_key,
             sum(CASE WHEN stock - next_stock < 0 THEN 0 ELSE stock - next_stock END) AS units_sold
      FROM n GROUP BY market, period, item_key)
SELECT r.market, r.period, r.snapshots, r.rows, k.items, k.units_sold
FROM (SELECT market, period, count(DISTINCT price_timestamp) AS snapshots, count(*) AS rows
      FROM q GROUP BY market, period) r
JOIN (SELECT market, period, count(*) AS items, CAST(sum(units_sold) AS BIGINT) AS units_sold
      FROM u GROUP BY market, period) k
  ON r.market = k.market AND r.period = k.period
