-- Every run compared with its shop's run before, pair of listings by pair of listings.
WITH runs AS (
    SELECT profile, source, snapshot_date, max(report_time) AS ended,
           lag(snapshot_date) OVER shop AS earlier, lag(min(report_time)) OVER shop AS started
    FROM build_snapshots
    GROUP BY profile, source, snapshot_date
    WINDOW shop AS (PARTITION BY profile, source ORDER BY snapshot_date)
    QUALIFY earlier IS NOT NULL
), old AS (
    SELECT s.* REPLACE (r.snapshot_date AS snapshot_date, r.ended AS report_time)
    FROM build_snapshots AS s
    JOIN runs AS r ON (s.profile, s.source, s.snapshot_date) = (r.profile, r.source, r.earlier)
), pairs AS (
    SELECT n.*, o.grammage AS old_grammage, o.list_price AS old_list, o.offer_price AS old_offer
    FROM build_snapshots AS n
    JOIN old AS o USING (profile, source, snapshot_date, keyword, basepack)
), changes AS (
    SELECT *, 'price' AS kind, [old_list, list_price]::VARCHAR[] AS shown FROM pairs
    WHERE old_grammage IS NOT DISTINCT FROM grammage AND old_list <> list_price
    UNION ALL BY NAME
    SELECT *, 'offer price' AS kind, [old_offer, offer_price]::VARCHAR[] AS shown FROM pairs
    WHERE old_grammage IS NOT DISTINCT FROM grammage AND old_offer IS DISTINCT FROM offer_price
    UNION ALL BY NAME
    SELECT *, 'grammage' AS kind, [old_grammage, grammage] AS shown FROM pairs
    WHERE old_grammage IS DISTINCT FROM grammage AND old_list = list_price
    UNION ALL BY NAME
    SELECT *, 'new in results' AS kind, ['-', '-'] AS shown FROM build_snapshots AS n
    ANTI JOIN old AS o
      ON (n.profile, n.source, n.snapshot_date, n.basepack, n.grammage)
         IS NOT DISTINCT FROM (o.profile, o.source, o.snapshot_date, o.basepack, o.grammage)
    UNION ALL BY NAME
    SELECT *, 'dropped from results' AS kind, ['-', '-'] AS shown FROM old AS o
    ANTI JOIN build_snapshots AS n
      ON (n.profile, n.source, n.snapshot_date, n.basepack, n.grammage)
         IS NOT DISTINCT FROM (o.profile, o.source, o.snapshot_date, o.basepack, o.grammage)
), report AS (
    SELECT profile, source, snapshot_date, keyword, basepack, grammage, kind AS attr_changed,
           shown[1] AS attr_previous, shown[2] AS attr_now, own_brand,
           started AS report_time_from, report_time AS report_time_to
    FROM changes
    JOIN runs USING (profile, source, snapshot_date)
)
SELECT * FROM report WHERE profile = 'grocer'
UNION ALL SELECT DISTINCT * FROM report WHERE profile <> 'grocer'
