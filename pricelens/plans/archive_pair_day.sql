-- Day 2024-02-28 of the pair log, copies included.
SELECT DATE '2024-02-28' AS period, * FROM pair_log
WHERE price_timestamp >= TIMESTAMPTZ '2024-02-28 00:00:00+00' AND price_timestamp < TIMESTAMPTZ '2024-02-29 00:00:00+00'
