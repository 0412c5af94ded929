-- Competitors' price cuts in the fourteen days around own brands' cuts.
WITH cuts AS (
    SELECT p.source, keyword, p.snapshot_date, is_own
    FROM consecutive_prices AS p
    JOIN product_keywords AS k
      ON (p.source, p.snapshot_date, p.basepack) = (k.source, k.snapshot_date, k.basepack)
     AND p.grammage IS NOT DISTINCT FROM k.grammage
    WHERE price <= 0.95 * old_price::DECIMAL(30, 2)
), around AS (
    SELECT own.*, rival.snapshot_date - own.snapshot_date AS days
    FROM (SELECT source, keyword, snapshot_date, count(*) AS own_cuts
          FROM cuts WHERE is_own GROUP BY ALL) AS own
    LEFT JOIN (SELECT * FROM cuts WHERE NOT is_own) AS rival USING (source, keyword)
)
SELECT source, keyword, snapshot_date, own_cuts,
       count(*) FILTER (days BETWEEN -14 AND -1) AS rival_cuts_before,
       count(*) FILTER (days BETWEEN 1 AND 14) AS rival_cuts_after,
       (min(days) FILTER (days BETWEEN 1 AND 14))::INT AS days_to_response
FROM around
GROUP BY ALL
