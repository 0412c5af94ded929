-- The ledger's totals after each week of scans.
WITH weeks AS (
    SELECT date_trunc('week', captured_at)::DATE AS week, count(DISTINCT (page_url, captured_at)) AS scans
    FROM raw_posts
    GROUP BY ALL
), last_scans AS (
    SELECT week, page_url, max(captured_at) AS captured_at
    FROM weeks JOIN raw_posts ON captured_at < week + 7
    GROUP BY ALL
)
SELECT week, scans,
       (SELECT count(*) FROM added_posts WHERE captured_at::DATE BETWEEN week AND week + 6) AS added,
       (SELECT count(*) FROM post_ledger)
           + (SELECT count(*) FROM added_posts WHERE captured_at < week + 7) AS ledger_rows,
       (SELECT count(*) FROM post_ledger
        WHERE if_new = 1 AND page_url NOT IN (SELECT page_url FROM last_scans AS s WHERE s.week = w.week))
           + (SELECT count(*) FROM added_posts JOIN last_scans AS s USING (page_url, captured_at)
              WHERE s.week = w.week) AS flagged_new
FROM weeks AS w
