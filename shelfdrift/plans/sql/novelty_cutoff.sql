-- Result pages with the relevant titles that they add, kept until one adds none.
WITH cards AS (
    SELECT *, min(pg_no) OVER (PARTITION BY source, snapshot_date, keyword, sku) AS first_page
    FROM marketplace_listings
    LEFT JOIN keyword_relevance USING (keyword, sku)
), result_pages AS (
    SELECT source, snapshot_date, keyword, pg_no, count(DISTINCT (capture_id, pos_in_pg)) AS cards,
           count(DISTINCT sku) FILTER (relevance = 'relevant' AND pg_no = first_page) AS new_titles
    FROM cards
    GROUP BY ALL
)
SELECT *, pg_no = count(*) FILTER (new_titles > 0)
                  OVER (PARTITION BY source, snapshot_date, keyword ORDER BY pg_no) AS kept
FROM result_pages
