-- What merging all scans does to each page.
SELECT page_url, count(*) FILTER (kind = 'scan') AS scans,
       count(*) FILTER (kind = 'seen') AS posts_seen,
       count(*) FILTER (kind = 'added') AS new_posts,
       count(*) FILTER (kind = 'before') AS ledger_before,
       count(*) FILTER (kind = 'after') AS ledger_rows,
       count(*) FILTER (kind = 'flagged') AS flagged_new
FROM (
    SELECT page_url, 'scan' AS kind FROM raw_posts GROUP BY page_url, captured_at
    UNION ALL SELECT page_url, 'seen' FROM linked_articles
    UNION ALL SELECT page_url, 'added' FROM added_posts
    UNION ALL SELECT page_url, 'before' FROM post_ledger
    UNION ALL SELECT page_url, 'after' FROM merge_ledger
    UNION ALL SELECT page_url, 'flagged' FROM merge_ledger WHERE if_new = 1
)
GROUP BY page_url
