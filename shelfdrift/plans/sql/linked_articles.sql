-- The articles that have a permalink, cleaned, with the time of their scan.
SELECT DISTINCT capture_id, pos_in_pg, replace(concat(caption, chr(10), tags), '''', '') AS post_text,
       coalesce(nullif(aria_label, ''), link_text, '') AS post_date,
       split_part(href, '?', 1) AS post_url, coalesce(page, '') AS page, page_url,
       date_trunc('minute', captured_at + INTERVAL 6 HOUR) AS report_time, captured_at
FROM raw_posts
WHERE post_url <> ''
