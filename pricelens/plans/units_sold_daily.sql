-- Sum of falls in stock per market, day and key, the closing stock counted as sold.
WITH q AS (SELECT DISTINCT * FROM quotes),
s AS (
  SELECT *, CASE WHEN market = 'csgomarket'
                 THEN CAST(count(*) OVER (PARTITION BY market, period, item_key, price_timestamp) AS INTEGER)
                 ELSE market_cup END AS stock
  FROM q),
n AS (
  SELECT *,
         lead(stock, 1, 0) OVER w AS next_stock,
         row_number() OVER (PARTITION BY market, period, item_key ORDER BY price_timestamp DESC, row_seq DESC) AS rn_desc
  FROM s WINDOW w AS (PARTITION BY market, period, item_key ORDER BY price_timestamp, row_seq))
SELECT market, period, item_key,
       CAST(sum(CASE WHEN stock - next_stock < 0 THEN 0 ELSE stock - next_stock END) AS BIGINT) AS units_sold,
       max(stock) FILTER (WHERE rn_desc = 1) AS closing_stock
FROM n GROUP BY market, period, item_key
