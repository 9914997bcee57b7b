-- Snapshots in which some row was stored more than once.
WITH c AS (SELECT market, price_timestamp, row_seq, count(*) AS copies FROM quotes GROUP BY ALL)
SELECT market, price_timestamp, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows, max(copies) AS max_copies
FROM c GROUP BY market, price_timestamp HAVING max(copies) > 1
