-- ln(price) and its change from the previous positive-price row of the same market, day and key.
WITH q AS (SELECT DISTINCT * FROM quotes WHERE price > 0),
l AS (SELECT *, ln(CAST(price AS DOUBLE)) AS log_price FROM q)
SELECT market, period, item_key, price_timestamp, row_seq, log_price,
       log_price - lag(log_price) OVER (PARTITION BY market, period, item_key ORDER BY price_timestamp, row_seq) AS log_return
FROM l
