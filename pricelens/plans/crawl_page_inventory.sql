-- Pages, landed rows, page range and landing times of every crawl.
SELECT market, crawl_ts, count(DISTINCT page_no) AS pages, count(*) AS landed_rows,
       min(page_no) AS first_page, max(page_no) AS last_page, min(landed_ts) AS first_landed, max(landed_ts) AS last_landed
FROM raw_pages GROUP BY market, crawl_ts
