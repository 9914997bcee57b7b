-- Daily history of 2024-03-06.
SELECT * FROM (
WITH q AS (SELECT DISTINCT * FROM quotes),
s AS (
  SELECT *, CASE WHEN market = 'csgomarket'
                 THEN CAST(count(*) OVER (PARTITION BY market, period, item_key, price_timestamp) AS INTEGER)
                 ELSE market_cup END AS stock
  FROM q),
n AS (SELECT *, lead(stock, 1, 0) OVER (PARTITION BY market, period, item_key ORDER BY price_timestamp, row_seq) AS next_stock FROM s),
m AS (
  SELECT market, period, item_key,
         CASE WHEN count(price) > 0 THEN
           CAST(((sum(CAST(price * 10000 AS BIGINT)) + 5 * count(price)) // (10 * count(price))) / 1000.0 AS DECIMAL(18,3))
         END AS avg_price,
         round(stddev_samp(ln(CAST(price AS DOUBLE))) FILTER (WHERE price > 0), 3) AS volatility,
         CAST(sum(CASE WHEN stock - next_stock < 0 THEN 0 ELSE stock - next_stock END) AS BIGINT) AS purchased_by_day
  FROM n GROUP BY market, period, item_key),
c AS (SELECT item_key, max(name) AS name, max(quality) AS quality, bool_or(coalesce(stattrack, false)) AS stattrack
      FROM catalog GROUP BY item_key)
SELECT c.name, c.quality, c.stattrack, m.volatility, m.purchased_by_day, m.avg_price, m.period,
       m.market AS market_name,
       regexp_split_to_array(regexp_replace(c.name, '★ ', ''), '\s*\|\s*')[1] AS weapon_name
FROM m JOIN c ON m.item_key = c.item_key
) h WHERE period = DATE '2024-03-06'
