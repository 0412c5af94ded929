-- Offer tags that a title has in only one of two consecutive runs.
WITH cards AS (
    SELECT source, snapshot_date, sku,
           dense_rank() OVER (PARTITION BY source ORDER BY snapshot_date) AS run_no,
           lower(regexp_replace(offer, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS tag
    FROM raw_listings
    WHERE profile <> 'grocer'
), titles AS (
    SELECT source, snapshot_date, sku, run_no,
           coalesce(list(DISTINCT tag) FILTER (tag <> ''), []) AS tags
    FROM cards
    WHERE sku <> ''
    GROUP BY ALL
), compared AS (
    SELECT source, new.snapshot_date, sku, old.tags AS old_tags, new.tags AS new_tags,
           unnest(old.tags || new.tags) AS tag
    FROM titles AS old
    JOIN titles AS new USING (source, sku)
    WHERE new.run_no = old.run_no + 1
)
SELECT source, snapshot_date, sku, tag,
       CASE WHEN list_contains(new_tags, tag) THEN 'started' ELSE 'ended' END AS event
FROM compared
WHERE list_contains(old_tags, tag) <> list_contains(new_tags, tag)
