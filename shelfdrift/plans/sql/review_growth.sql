-- Review counts per title and run, and their growth.
WITH counts AS (
    SELECT source, sku, snapshot_date, max(substr(reviews, 2, length(reviews) - 2)::INT) AS review_count
    FROM marketplace_listings
    WHERE sku <> '' AND regexp_full_match(reviews, '(?s).[0-9]{1,9}.')
    GROUP BY ALL
)
SELECT *, review_count - lag(review_count) OVER title AS gained,
       gained / (snapshot_date - lag(snapshot_date) OVER title) AS per_day
FROM counts
WINDOW title AS (PARTITION BY source, sku ORDER BY snapshot_date)
