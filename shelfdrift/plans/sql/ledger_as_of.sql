-- The ledger after the scans from before the last scanned week.
WITH early_scans AS (
    SELECT page_url, max(captured_at) AS last_scan FROM raw_posts
    WHERE captured_at < (SELECT date_trunc('week', max(captured_at)) FROM raw_posts)
    GROUP BY page_url
)
SELECT * EXCLUDE (last_scan) REPLACE (if(last_scan IS NULL, if_new, 0) AS if_new)
FROM post_ledger LEFT JOIN early_scans USING (page_url)
UNION ALL BY NAME
SELECT post_text, post_date, post_date_refined, post_url, page, page_url, report_time,
       (captured_at = last_scan)::INT AS if_new
FROM added_posts JOIN early_scans USING (page_url)
WHERE captured_at <= last_scan
