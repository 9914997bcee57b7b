-- Final pair log of a stream of quotes: the round-by-round price gaps of the whole table.
WITH q AS (SELECT DISTINCT *, time_bucket(INTERVAL 20 MINUTE, CAST(price_timestamp AS TIMESTAMP)) AS slot FROM quotes),
s AS (SELECT market, slot, max(price_timestamp) AS ts FROM q GROUP BY market, slot),
r AS (SELECT q.* FROM q JOIN s ON q.market = s.market AND q.slot = s.slot AND q.price_timestamp = s.ts)
SELECT CAST(CAST(a.price_timestamp AS TIMESTAMP) AS DATE) AS period, a.price_timestamp, b.price_timestamp AS price_timestamp_2,
       a.item_key, 'market.' || a.market AS market_1, a.price AS price_1,
       'market.' || b.market AS market_2, b.price AS price_2,
       CAST(abs(a.price - b.price) AS DECIMAL(19,4)) AS delta_price, a.url AS url_1, b.url AS url_2
FROM r a JOIN r b ON a.slot = b.slot AND a.item_key = b.item_key AND a.market < b.market
