-- Day 2024-03-06 of the quote history, copies included.
SELECT market, period, row_seq, price_timestamp, item_key, price, url, market_cup FROM quotes
WHERE price_timestamp >= TIMESTAMPTZ '2024-03-06 00:00:00+00' AND price_timestamp < TIMESTAMPTZ '2024-03-07 00:00:00+00'
