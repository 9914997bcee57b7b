-- 20-minute rounds a market did not cover.
WITH b AS (SELECT min(period) AS lo, max(period) AS hi FROM quotes),
slots AS (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 20 MINUTE, INTERVAL 20 MINUTE)) AS slot_start FROM b),
m AS (SELECT DISTINCT market FROM quotes),
covered AS (SELECT DISTINCT market, time_bucket(INTERVAL 20 MINUTE, CAST(price_timestamp AS TIMESTAMP)) AS slot_start FROM quotes)
SELECT m.market, s.slot_start FROM m, slots s
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.market = m.market AND c.slot_start = s.slot_start)
