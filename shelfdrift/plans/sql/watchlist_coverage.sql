-- Each run's keywords against the watchlist.
WITH searched AS (
    SELECT source, snapshot_date, keyword, count(DISTINCT (profile, capture_id, pos_in_pg)) AS found,
           max(pg_no) - count(DISTINCT pg_no) AS holes
    FROM accumulate_listings
    GROUP BY ALL
), due AS (
    SELECT DISTINCT source, snapshot_date, target AS keyword, true AS watched
    FROM searched JOIN watchlist USING (source)
)
SELECT source, snapshot_date, keyword, coalesce(found, 0) AS cards, coalesce(holes, 0) AS missing_pages,
       CASE WHEN watched IS NULL THEN 'unwatched' WHEN found IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM searched
FULL JOIN due USING (source, snapshot_date, keyword)
