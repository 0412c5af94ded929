-- Each product's sightings in a shop, with launches and discontinuations.
SELECT source, basepack, grammage, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS runs_seen, count(*) FILTER (missed > 0) AS comebacks,
       coalesce(max(missed), 0) AS longest_absence, min(run_no) > 3 AS launched,
       max(last_run) - max(run_no) >= 3 AS discontinued, bool_or(is_own) AS is_own
FROM (SELECT *, run_no - 1 - lag(run_no) OVER (PARTITION BY source, basepack, grammage
                                               ORDER BY run_no) AS missed
      FROM product_prices)
JOIN priced_runs USING (source, run_no, snapshot_date)
GROUP BY source, basepack, grammage
