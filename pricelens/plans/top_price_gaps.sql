-- The ten largest distinct logged gaps of each day.
WITH p AS (SELECT DISTINCT * FROM pair_log WHERE delta_price IS NOT NULL),
r AS (SELECT CAST(CAST(price_timestamp AS TIMESTAMP) AS DATE) AS period, *,
             row_number() OVER (PARTITION BY CAST(CAST(price_timestamp AS TIMESTAMP) AS DATE)
                                ORDER BY delta_price DESC, price_timestamp DESC,
                                         item_key ASC NULLS FIRST, market_1 ASC NULLS FIRST, market_2 ASC NULLS FIRST,
                                         price_1 ASC NULLS FIRST, price_2 ASC NULLS FIRST,
                                         url_1 ASC NULLS FIRST, url_2 ASC NULLS FIRST) AS rank
      FROM p)
SELECT period, CAST(rank AS INTEGER) AS rank, price_timestamp, item_key, market_1, price_1, market_2, price_2,
       delta_price, url_1, url_2
FROM r WHERE rank <= 10
