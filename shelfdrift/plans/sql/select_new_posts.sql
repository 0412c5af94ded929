-- The flagged posts of the scanned pages, with their headlines.
SELECT *, regexp_replace(post_text, '(?s)^(.{65}).*', '\1 ...') AS headline
FROM merge_ledger
WHERE if_new = 1 AND page_url IN (SELECT page_url FROM raw_posts)
