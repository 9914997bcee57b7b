-- The quote history, unchanged.
SELECT market, period, row_seq, price_timestamp, item_key, price, url, market_cup FROM quotes
