-- The date that each post's label means.
SELECT capture_id, pos_in_pg, post_date, post_date_refined FROM dated_articles
