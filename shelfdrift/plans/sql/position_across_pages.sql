-- Each marketplace card's rank in its whole search.
SELECT *, (row_number() OVER (PARTITION BY source, snapshot_date, keyword
                              ORDER BY pg_no, capture_id, pos_in_pg))::INT AS position
FROM (SELECT DISTINCT capture_id, pos_in_pg, source, snapshot_date, keyword, pg_no
      FROM marketplace_listings)
