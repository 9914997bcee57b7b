-- Newest snapshot of each market, its age against the newest snapshot overall, and its rows.
WITH n AS (SELECT market, max(price_timestamp) AS snapshot_ts FROM quotes GROUP BY market),
r AS (SELECT q.market, count(*) AS rows
      FROM (SELECT DISTINCT * FROM quotes) q JOIN n ON q.market = n.market AND q.price_timestamp = n.snapshot_ts
      GROUP BY q.market),
a AS (SELECT n.*, (epoch_us((SELECT max(snapshot_ts) FROM n)) - epoch_us(snapshot_ts)) / 60000000.0 AS age_minutes FROM n)
SELECT a.market, a.snapshot_ts, a.age_minutes, r.rows, a.age_minutes > 60 AS stale
FROM a JOIN r ON a.market = r.market
