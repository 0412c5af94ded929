-- Each dated post of the ledger once, with all its texts.
SELECT page_url, post_url, min(post_date_refined) AS day, date_trunc('week', day)::DATE AS week,
       string_agg(post_text, ' ') AS texts
FROM post_ledger
GROUP BY page_url, post_url
HAVING day IS NOT NULL
