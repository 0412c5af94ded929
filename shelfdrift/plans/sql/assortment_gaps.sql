-- Widely shown products that a shop's latest run lacks.
WITH shelf AS (
    SELECT * FROM build_snapshots
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY source)
), common AS (
    SELECT keyword, basepack, grammage, count(DISTINCT source) AS shops_showing, shops_searched,
           count(own_brand) > 0 AS is_own
    FROM shelf
    JOIN (SELECT keyword, count(DISTINCT source) AS shops_searched FROM shelf GROUP BY ALL)
         USING (keyword)
    GROUP BY ALL
    HAVING shops_showing >= 2 AND 10 * shops_showing >= shops_searched
), expected AS (
    SELECT * FROM (SELECT DISTINCT source, keyword FROM shelf) JOIN common USING (keyword)
)
SELECT *, (SELECT max(snapshot_date) FROM build_snapshots AS s
           WHERE s.source = e.source AND s.basepack = e.basepack
             AND s.grammage IS NOT DISTINCT FROM e.grammage) AS last_listed
FROM expected AS e
WHERE NOT EXISTS (SELECT 1 FROM shelf AS s
                  WHERE s.source = e.source AND s.basepack = e.basepack
                    AND s.grammage IS NOT DISTINCT FROM e.grammage)
