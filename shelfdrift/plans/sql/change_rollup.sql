-- The history's changes by week, kind and keyword, with every subtotal.
SELECT week, attr_changed, keyword, count(own_brand) AS changes_own,
       count(*) - count(own_brand) AS changes_other,
       count(DISTINCT (basepack, grammage)) AS products, count(DISTINCT source) AS shops
FROM (SELECT *, date_trunc('week', snapshot_date)::DATE AS week FROM change_log_backfill)
GROUP BY CUBE (week, attr_changed, keyword)
HAVING count(*) > 0
