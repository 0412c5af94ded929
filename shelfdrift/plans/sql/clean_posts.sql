-- Articles as posts.
SELECT * EXCLUDE (captured_at) FROM linked_articles
