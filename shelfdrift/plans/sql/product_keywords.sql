-- The keywords under which a run found each product.
SELECT DISTINCT source, snapshot_date, basepack, grammage, keyword FROM build_snapshots
