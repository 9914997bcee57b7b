-- Runs of consecutive 20-minute rounds with a positive gap per key and market pair.
WITH r AS (
  SELECT item_key, market_1, market_2, time_bucket(INTERVAL 20 MINUTE, CAST(price_timestamp AS TIMESTAMP)) AS slot,
         max(delta_price) AS gap
  FROM pair_log WHERE delta_price > 0 GROUP BY ALL),
n AS (SELECT *, epoch_us(slot) // 1200000000 - row_number() OVER (PARTITION BY item_key, market_1, market_2 ORDER BY slot) AS run
      FROM r)
SELECT item_key, market_1, market_2, min(slot) AS run_start, max(slot) AS run_end, count(*) AS rounds, max(gap) AS max_gap
FROM n GROUP BY item_key, market_1, market_2, run
