-- One ledger row per link and text.
SELECT DISTINCT ON (page_url, post_url, post_text)
       page_url, post_url, post_text, post_date, post_date_refined, page,
       min(if_new) OVER post AS if_new, report_time, count(*) OVER post AS copies
FROM post_ledger
WINDOW post AS (PARTITION BY page_url, post_url, post_text)
ORDER BY post_date_refined IS NULL, report_time, post_date_refined, post_date NULLS LAST, page NULLS LAST
