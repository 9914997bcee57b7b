-- Quotes without replayed copies.
SELECT DISTINCT * FROM quotes
