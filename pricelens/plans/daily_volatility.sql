-- Sample standard deviation of ln(price) over positive prices per market, day and item key.
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT market, period, item_key,
       count(*) FILTER (WHERE price > 0) AS positive_rows,
       stddev_samp(ln(CAST(price AS DOUBLE))) FILTER (WHERE price > 0) AS volatility
FROM q GROUP BY market, period, item_key
