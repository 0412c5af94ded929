-- The ledger after all scans.
SELECT * REPLACE (CASE WHEN page_url IN (SELECT page_url FROM raw_posts) THEN 0 ELSE if_new END AS if_new)
FROM post_ledger
UNION ALL BY NAME
SELECT post_text, post_date, post_date_refined, post_url, page, page_url, report_time,
       (captured_at = last_scan)::INT AS if_new
FROM added_posts
JOIN (SELECT page_url, max(captured_at) AS last_scan FROM raw_posts GROUP BY page_url) USING (page_url)
