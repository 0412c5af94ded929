-- The unseen posts that no earlier scan holds either.
SELECT * FROM unseen_posts
QUALIFY rank() OVER (PARTITION BY page_url, post_text, post_date_refined ORDER BY captured_at) = 1
