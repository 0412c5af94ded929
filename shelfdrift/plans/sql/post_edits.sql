-- Sightings of a post whose text differs from the sighting before.
WITH sightings AS (
    SELECT *, row_number() OVER post AS place, lag(post_text) OVER post AS old_text,
           lag(report_time) OVER post AS last_seen_old
    FROM linked_articles
    WINDOW post AS (PARTITION BY page_url, post_url ORDER BY captured_at, capture_id, pos_in_pg)
)
SELECT page_url, post_url,
       (row_number() OVER (PARTITION BY page_url, post_url ORDER BY place))::INT AS edit_no,
       old_text, post_text AS new_text, last_seen_old, report_time AS first_seen_new
FROM sightings
WHERE old_text <> post_text
