-- Every listing's latest state.
SELECT DISTINCT ON (source, keyword, basepack, grammage)
       source, keyword, basepack, grammage, list_price, offer_price, report_time,
       min(snapshot_date) OVER (PARTITION BY source, keyword, basepack, grammage) AS first_seen,
       snapshot_date AS last_seen,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY source) AS listed
FROM build_snapshots
ORDER BY snapshot_date DESC, report_time DESC, list_price, offer_price NULLS LAST
